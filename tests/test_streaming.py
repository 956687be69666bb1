"""The current visit table under new checkpoints and replayed batches."""

from __future__ import annotations

from kartoteka.streaming import revisions as rv


def made_up_visits(spark, ids, revision):
    return spark.createDataFrame([(i, revision) for i in ids], "id bigint, last_revision string").selectExpr(
        *[c.split()[0] if c.split()[0] in ("id", "last_revision") else f"cast(null as {c.split()[1]}) as {c.split()[0]}" for c in rv.VISIT_SCHEMA.split(", ")])


def test_versions_may_arrive_in_any_order(spark, tmp_path):
    table = str(tmp_path / "current")
    rv.add_versions(made_up_visits(spark, range(40, 90), "2024-02-01T00:00:00"), table)
    rv.add_versions(made_up_visits(spark, range(50), "2024-01-01T00:00:00"), table)
    for current in (rv.read_current(spark, table), rv.compact(spark, table, str(tmp_path / "compact"))):
        assert sorted(r["id"] for r in current.collect()) == list(range(90))
        assert current.where("last_revision = '2024-02-01T00:00:00'").count() == 50


def test_replayed_batch_changes_nothing(spark, tmp_path):
    table = str(tmp_path / "current")
    for revision in ("2024-01-01T00:00:00", "2024-03-01T00:00:00", "2024-01-01T00:00:00"):
        rv.add_versions(made_up_visits(spark, range(5), revision), table)
    current = rv.read_current(spark, table).collect()
    assert sorted((r["id"], r["last_revision"]) for r in current) == [(i, "2024-03-01T00:00:00") for i in range(5)]


def test_a_stream_goes_on_from_its_checkpoint(spark, tmp_path):
    landing, table, checkpoint = (str(tmp_path / name) for name in ("landing", "table", "checkpoint"))
    for k in range(3):
        made_up_visits(spark, range(10 * k, 10 * k + 15), f"2024-0{k + 1}-01T00:00:00").coalesce(1).write.mode("append").parquet(landing)
        assert rv.run_revision_stream(spark, landing, table, checkpoint).count() == 10 * k + 15
    # Each file was taken once.
    assert spark.read.parquet(table).count() == 45
