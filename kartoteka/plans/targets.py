"""The nine migration targets, built from per-model source tables.

Every builder takes ``src``, a dict of source DataFrames named after the models (``visit``, ``patient``, ...),
with ``id`` and relation keys as ``bigint`` and all other values as text, exactly as staged. It returns a
:class:`TargetResult`: the target rows that pass validation (every column text, in the target's order), the
rejected rows with their errors, and the issue log. Child collections are aggregated per parent before they
meet the driving table, so no target row is ever multiplied.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dosage import dosage_number_text, dosage_unit_code, plain_decimal_text
from ..functions.identifiers import email_ok, licence_ok, pesel_valid, phone_ok, postcode_ok
from ..functions.text import blank_to_null, first_available, is_blank, merge_text, not_blank, strip_ws, truncate
from ..functions.timestamps import combine_date_time, parse_date, parse_dmy_date, render_timestamp_text
from ..operators.codes import contains_flag, flag, recode
from ..operators.lists import code_list, ordered_list
from ..operators.lookups import exists_flag, lookup, verified_reference
from ..operators.validation import ERROR, WARNING, Rule, route, with_issues
from ..operators.versions import latest_per_key
from .patient_jobs import ADDRESS_PARTS, DEFAULT_COUNTRY, NO_RIGHTS, SEX_CODES
from .visit_jobs import RECEPTION_MODES, STATUS_CODES, reception_mode, status_code



def null() -> Column:
    return F.lit(None).cast("string")


def empty() -> Column:
    return F.lit("")

# Target headers, in the order of the target definitions.
HEADERS = {
    "visits": "InstalacjaId;IdImport;JednostkaId;JednostkaIdImport;PacjentId;PacjentIdImport;PacjentPesel;"
              "PracownikId;PracownikIdImport;ZasobIdImport;PracownikNPWZ;PracownikPesel;PlatnikIdImportu;"
              "JednostkaRozliczeniowaId;JednostkaRozliczeniowaIdImportu;DataUtworzenia;DataOd;DataDo;CzasOd;CzasDo;"
              "Status;NFZ;NieRozliczaj;Dodatkowy;Komentarz;TrybPrzyjecia;TrybDalszegoLeczenia;TypWizyty;"
              "KodSwiadczeniaNFZ;KodUprawnieniaPacjenta;ProceduryICD9;RozpoznaniaICD10;DokumentSkierowujacyIdImportu",
    "visit_cards": "InstalacjaId;IdImport;IdImportPrefix;DataWystawienia;DataAutoryzacji;PracownikWystawiajacyIdImport;"
                   "PracownikWystawiajacyNpwz;PracownikWystawiajacyPesel;WizytaIdImport;Wywiad;BadaniePrzedmiotowe;"
                   "PrzyjmowaneLeki;PrzebiegLeczenia;Zalecenia;Zabiegi;Inne;NiezdolnoscOd;NiezdolnoscDo;"
                   "RozpoznaniaICD10;RozpoznanieGlowneICD10;RozpoznanieWspolistniejaceICD10;RozpoznanieOpisowe;"
                   "ProceduryICD9",
    "patients": "InstalacjaId;IdImport;UprawnieniePacjentaId;RodzajPacjenta;Imie;Nazwisko;Pesel;DataUrodzenia;CzyUmarl;"
                "DataZgonu;DrugieImie;NazwiskoRodowe;ImieOjca;NIP;Plec;Email;Telefon;TelefonDodatkowy;"
                "NumerDokumentuTozsamosci;TypDokumentuTozsamosci;KrajDokumentuTozsamosciKod;NrIdentyfikacyjnyUe;"
                "MiejsceUrodzenia;KodOddzialuNFZ;"
                + ";".join(f"{p}Zameldowanie" for p in ADDRESS_PARTS) + ";"
                + ";".join(f"{p}Zamieszkanie" for p in ADDRESS_PARTS) + ";"
                "Uwagi;Uchodzca;VIP;UprawnieniePacjenta;ImieOpiekuna;NazwiskoOpiekuna;PlecOpiekuna;"
                "DataUrodzeniaOpiekuna;PeselOpiekuna;TelefonOpiekuna;StopienPokrewienstwaOpiekuna;"
                "SprawdzUnikalnoscIdImportu;SprawdzUnikalnoscPesel;AktualizujPoPesel;NumerPacjenta",
    "staff": "InstalacjaId;IdImport;Imie;Nazwisko;Pesel;Email;Telefon;NPWZ;TytulNaukowyId;TytulNaukowyNazwa;"
             "TypPersoneluId;TypPersoneluNFZ;SpecjalizacjeIds;PersonelKierujacy;Konto;KontoLogin;"
             "NieWymagajZmianyHasla;PracownikNiemedyczny;SprawdzUnikalnoscPesel;SprawdzUnikalnoscNpwz;"
             "SprawdzUnikalnoscLoginu;ZachowajIdentyfikator;Usunieto",
    "permanent_drugs": "InstalacjaId;PacjentId;PacjentIdImport;PacjentPesel;PracownikId;PracownikIdImport;KodKreskowy;"
                       "DataZalecenia;DataZakonczenia;Dawkowanie;Ilosc;RodzajIlosci;KodOdplatnosci",
    "care_declarations": "InstalacjaId;IdImport;TypDeklaracjiPOZ;TypDeklaracjiPOZId;DataZlozenia;DataWygasniecia;"
                         "JednostkaId;JednostkaIdImport;PacjentId;PacjentIdImport;PacjentPesel;TypPacjentaId;"
                         "PracownikId;PracownikIdImport;PracownikNPWZ;PeselOpiekuna;PeselOpiekuna2;"
                         "KodTypuPodopiecznego;TypSzkolyId;KodRodzajuSzkoly;NazwaSzkoly;PatronSzkoly;RegonSzkoly;"
                         "UlicaSzkoly;KodPocztowySzkoly;KodGminySzkoly;MiejscowoscSzkoly;NrDomuSzkoly;"
                         "NrTelefonuSzkoly;NrUmowyUbezpieczeniowej;NIP;ProfilaktykaFluorkowa;Komentarz",
    "units": "IdImport;Nazwa;Aktywna;IdWewnetrzny",
    "entitlement_documents": "InstalacjaId;IdImport;KodDokumentu;KodUprawnienia;NazwaDokumentu;PacjentId;"
                             "PacjentIdImport;PacjentPesel;KodOddzialuNFZ;NIP;DataOd;DataDo;DataWystawienia;"
                             "KodInstytucjiWystawiajacej;NazwaInstytucjiWystawiajacej;Numer;TypOswiadczenia;"
                             "PodstawaOswiadczenia;PeselOpiekuna;RodzajZezwoleniaLubOchrony;InstytucjaWystawiajaca;"
                             "EwusId",
    "vaccinations": "InstalacjaId;IdImport;PacjentIdImport;PacjentPesel;PracownikIdImport;PracownikNPWZ;PracownikPesel;"
                    "Nazwa;MiejscePodania;NrSerii;DataPodania;DataWaznosci;DrogaPodaniaId;CzyZKalendarza;"
                    "SzczepienieId;Dawka",
}
COLUMNS = {name: header.split(";") for name, header in HEADERS.items()}
FILES = {
    "visits": "wizyty.csv",
    "visit_cards": "karty_wizyt.csv",
    "patients": "pacjenci.csv",
    "staff": "pracownicy.csv",
    "permanent_drugs": "stale_leki_pacjenta.csv",
    "care_declarations": "deklaracje_poz.csv",
    "units": "jednostki.csv",
    "entitlement_documents": "dokumenty_uprawniajace.csv",
    "vaccinations": "szczepienia.csv",
}

# Code tables of our own where the target gives only a code range; each is a parameter of its builder.
# Identity document types: ID card D, passport P, driving licence J, other I.
IDENTITY_TYPES = {"id_card": "D", "passport": "P", "driving_license": "J", "other": "I"}
# Guardian relation: parent 1, legal guardian 4, other relative or person 5.
RELATIONS = {"matka": "1", "ojciec": "1", "opiekun prawny": "4", "babcia": "5", "dziadek": "5", "inny": "5"}
PHYSICIAN_ROLES = ("LEK", "LEKD")
NON_MEDICAL_ROLES = ("REJ",)
VACCINATION_FROM_CALENDAR = "Z kalendarza szczepień"
VISIT_CARD_PREFIX = "VISITCARD"
COMMENT_LIMIT = 255
DEFAULT_DOCUMENT_COUNTRY = "PL"


@dataclass
class TargetResult:
    """A routed target: one row per driving row with its key, target columns, errors, warnings, issues and verdict.

    ``accepted``, ``rejected`` and ``issues`` are views of ``routed``. A job that needs several of them writes
    ``routed`` once and takes the views of the written table (:meth:`over`), so the target is built once.
    """

    name: str
    routed: DataFrame

    def over(self, routed: DataFrame) -> TargetResult:
        return TargetResult(self.name, routed)

    @property
    def accepted(self) -> DataFrame:
        return self.routed.where("accepted").select(*COLUMNS[self.name])

    @property
    def rejected(self) -> DataFrame:
        return self.routed.where(~F.col("accepted")).select("row_key", "errors", "warnings", *COLUMNS[self.name])

    @property
    def issues(self) -> DataFrame:
        """One row per broken rule, with the source value that breaks it where the rule names one."""
        return self.routed.select(F.lit(self.name).alias("target"), "row_key", F.inline("issues"))


def _text(c: Column) -> Column:
    return c.cast("string")


def finish(name: str, rows: DataFrame, key: str, rules: list[Rule], out: dict[str, Column]) -> TargetResult:
    """Route the prepared rows by ``rules`` and project the target columns, all as text."""
    missing = set(COLUMNS[name]) - set(out)
    if missing:
        raise ValueError(f"{name}: no rule for columns {sorted(missing)}")
    projected = rows.select("*", *[_text(out[c]).alias(f"_t_{c}") for c in COLUMNS[name]])
    routed = route(with_issues(projected, rules, "_issues"), rules)
    routed = routed.selectExpr(f"CAST(`{key}` AS string) AS row_key", *[f"`_t_{c}` AS `{c}`" for c in COLUMNS[name]],
                               "errors", "warnings", "_issues AS issues", "accepted")
    return TargetResult(name, routed)


def _person_cols(prefix: str) -> dict[str, str]:
    return {f"{prefix}pwz": "pwz", f"{prefix}pesel": "pesel"}


def code_lists(src: dict[str, DataFrame]) -> tuple[DataFrame | None, DataFrame | None]:
    """ICD-10 diagnosis lists and ICD-9 procedure lists per visit, in link-id order.

    A list is None when its link or dictionary table is not among the sources.
    """
    def per_visit(child: str, dictionary: str, fk: str, name: str) -> DataFrame | None:
        if child not in src or dictionary not in src:
            return None
        links = src[child].dropDuplicates(["id"]).where(F.col("visit").isNotNull())
        codes = src[dictionary].select("id", strip_ws("code").alias("code")).where(F.col("code") != "")
        resolved = lookup(links, codes, fk, {"code": "code"}).where(F.col("code").isNotNull())
        return code_list(resolved, "visit", ["id"], "code", "codes").select(
            F.col("visit").alias(f"_v_{name}"), F.col("codes").alias(f"{name}_codes"))

    return per_visit("recognition", "icd10", "icd10", "icd10"), per_visit("medicalprocedure", "icd9", "icd9", "icd9")


def _with_lists(v: DataFrame, lists: tuple[DataFrame | None, DataFrame | None]) -> DataFrame:
    """Attach the code lists to the visits; an absent list gives a NULL column."""
    for name, codes in zip(("icd10", "icd9"), lists):
        if codes is None:
            v = v.withColumn(f"{name}_codes", null())
        else:
            v = v.join(codes, F.col("id") == F.col(f"_v_{name}"), "left").drop(f"_v_{name}")
    return v


# The visit columns that the visits target reads; the long texts of a visit belong to its card.
VISIT_COLUMNS = ["id", "patient", "doctor", "office", "created", "date", "timeFrom", "timeTo", "state", "visit_kind",
                 "reception_mode_choice", "visittype", "last_revision"]


def visit_errors() -> list[Rule]:
    """What keeps a visit out of the visits target, and with it the visit's card out of the cards."""
    state = strip_ws("state")
    return [
        Rule("id_missing", ERROR, F.col("id").isNull()),
        Rule("date_invalid", ERROR, parse_date("date").isNull(), F.col("date")),
        Rule("status_unmapped", ERROR, ~F.coalesce(state.isin(*STATUS_CODES), F.lit(False)), F.col("state")),
        Rule("reception_mode_invalid", ERROR, ~reception_mode().isin(*RECEPTION_MODES), F.col("reception_mode_choice")),
        Rule("patient_missing", ERROR, F.col("patient").isNull()),
        Rule("staff_missing", ERROR, F.col("doctor").isNull()),
        Rule("unit_missing", ERROR, F.col("office").isNull()),
    ]


def _with_unit(v: DataFrame, office: DataFrame, by_department: bool) -> DataFrame:
    """Add ``unit``, the key that a visit names its unit by, and whether the units target has that key."""
    v = lookup(v, office, "office", {"department": "department"})
    v = v.withColumn("unit", F.col("department" if by_department else "office").cast("string"))
    return exists_flag(v, "unit", office.select(F.col("department").cast("string").alias("department")), "department", "unit_found")


def build_visits(src: dict[str, DataFrame], run_ts: str, visit_types: dict[str, str] | None = None,
                 lists: tuple[DataFrame, DataFrame] | None = None, units_by_department: bool = False) -> TargetResult:
    """Visits with patient and staff identifiers, status, admission mode and code lists.

    A visit names its unit by office, while the units target is keyed by department. ``units_by_department`` looks up the
    office's department instead. Links to a patient, staff member or unit that is not migrated raise warnings; units are
    checked where the offices are among the sources.
    """
    v = latest_per_key(src["visit"].select(*VISIT_COLUMNS), "id")
    v = lookup(v, src["patient"], "patient", {"p_pesel": "pesel", "p_rights": "rights"}, found="patient_found")
    v = lookup(v, src["person"], "doctor", _person_cols("d_"), found="staff_found")
    if "office" in src:
        v = _with_unit(v, src["office"], units_by_department)
    elif units_by_department:
        raise ValueError("visits name their units by department only where the offices are among the sources")
    else:
        v = v.withColumn("unit", F.col("office").cast("string")).withColumn("unit_found", F.lit(True))
    v = _with_lists(v, lists or code_lists(src))
    rights = strip_ws("p_rights")
    out = {
        "InstalacjaId": null(), "IdImport": F.col("id"), "JednostkaId": empty(), "JednostkaIdImport": F.col("unit"),
        "PacjentId": empty(), "PacjentIdImport": F.col("patient"), "PacjentPesel": F.col("p_pesel"),
        "PracownikId": empty(), "PracownikIdImport": F.col("doctor"), "ZasobIdImport": empty(),
        "PracownikNPWZ": F.when(licence_ok("d_pwz"), F.col("d_pwz")), "PracownikPesel": F.col("d_pesel"),
        "PlatnikIdImportu": empty(), "JednostkaRozliczeniowaId": empty(), "JednostkaRozliczeniowaIdImportu": empty(),
        "DataUtworzenia": F.coalesce(render_timestamp_text("created"), F.lit(run_ts)),
        "DataOd": combine_date_time("date", "timeFrom", "00:00:00"),
        "DataDo": combine_date_time("date", "timeTo", None),
        "CzasOd": null(), "CzasDo": null(),
        "Status": status_code("state"), "NFZ": contains_flag("visit_kind", "NFZ"),
        "NieRozliczaj": F.lit("0"), "Dodatkowy": F.lit("0"), "Komentarz": empty(),
        "TrybPrzyjecia": reception_mode(), "TrybDalszegoLeczenia": null(),
        "TypWizyty": recode(strip_ws("visittype"), visit_types) if visit_types else null(),
        "KodSwiadczeniaNFZ": null(),
        "KodUprawnieniaPacjenta": F.when(rights == NO_RIGHTS, empty()).otherwise(blank_to_null(rights)),
        "ProceduryICD9": F.col("icd9_codes"), "RozpoznaniaICD10": F.col("icd10_codes"),
        "DokumentSkierowujacyIdImportu": null(),
    }
    rules = [
        *visit_errors(),
        Rule("patient_not_found", WARNING, F.col("patient").isNotNull() & ~F.col("patient_found"), F.col("patient")),
        Rule("staff_not_found", WARNING, F.col("doctor").isNotNull() & ~F.col("staff_found"), F.col("doctor")),
        Rule("unit_not_found", WARNING, F.col("office").isNotNull() & ~F.col("unit_found"), F.col("office")),
        Rule("end_time_missing", WARNING, combine_date_time("date", "timeTo", None).isNull(), F.col("timeTo")),
        Rule("licence_invalid", WARNING, not_blank("d_pwz") & ~licence_ok("d_pwz"), F.col("d_pwz")),
        Rule("created_replaced", WARNING, render_timestamp_text("created").isNull(), F.col("created")),
    ]
    if visit_types:
        unknown = not_blank("visittype") & ~strip_ws("visittype").isin(*visit_types)
        rules.append(Rule("visit_type_unmapped", WARNING, unknown, F.col("visittype")))
    return finish("visits", v, "id", rules, out)


def prescriptions(src: dict[str, DataFrame]) -> DataFrame:
    """Drug names prescribed at each visit, through recipe, recipe line and drug dictionary, in line order."""
    recipes = src["recipe"].select(F.col("id").alias("_recipe"), F.col("visit"))
    drugs = src["ver"].select(F.col("id").alias("_drug"),
                              first_available(*[c for c in ("name_text", "name") if c in src["ver"].columns])
                              .alias("drug_name")).where(F.col("drug_name").isNotNull())
    lines = (src["recipedrug"].select(F.col("id").alias("line"), "recipe", "drug")
             .join(recipes, F.col("recipe") == F.col("_recipe"))
             .join(drugs, F.col("drug") == F.col("_drug")))
    return ordered_list(lines, "visit", ["line"], "drug_name", "drugs") \
        .select("visit", "drugs", F.size("drugs").cast("int").alias("n_drugs"))


def build_visit_cards(src: dict[str, DataFrame], run_ts: str, split_diagnoses: bool = False,
                      lists: tuple[DataFrame, DataFrame] | None = None) -> TargetResult:
    """Visit cards: notes, prescribed drugs, sick leave and diagnosis lists of each visit.

    The card of a visit that the visits target rejects is rejected too, as it would belong to no visit.
    """
    v = latest_per_key(src["visit"], "id")
    v = lookup(v, src["person"], "doctor", _person_cols("d_"))
    notes = src["visitnotes"].dropDuplicates(["id"]).where(not_blank("note"))
    notes = ordered_list(notes, "visit", ["id"], "note", "_n").select(
        F.col("visit").alias("_vn"), F.array_join("_n", "\n").alias("notes_text"))
    drugs = prescriptions(src).select(F.col("visit").alias("_vd"), F.array_join("drugs", ", ").alias("drug_text"))
    leave = (src["sickleave"].where(F.col("visit").isNotNull()).groupBy(F.col("visit").alias("_vs"))
             .agg(F.min_by(F.struct("date_from", "date_to"), F.col("id")).alias("_sl")))
    v = (_with_lists(v, lists or code_lists(src))
         .join(notes, F.col("id") == F.col("_vn"), "left")
         .join(drugs, F.col("id") == F.col("_vd"), "left")
         .join(leave, F.col("id") == F.col("_vs"), "left"))
    codes = F.split(F.col("icd10_codes"), ",")
    issued = render_timestamp_text("date")
    out = {
        "InstalacjaId": null(), "IdImport": F.col("id").cast("string"), "IdImportPrefix": F.lit(VISIT_CARD_PREFIX),
        "DataWystawienia": issued,
        "DataAutoryzacji": F.coalesce(render_timestamp_text("last_revision"), issued, F.lit(run_ts)),
        "PracownikWystawiajacyIdImport": F.col("doctor"), "PracownikWystawiajacyNpwz": F.col("d_pwz"),
        "PracownikWystawiajacyPesel": F.col("d_pesel"), "WizytaIdImport": F.col("id"),
        "Wywiad": F.col("interview"), "BadaniePrzedmiotowe": F.col("examination"), "PrzyjmowaneLeki": empty(),
        "PrzebiegLeczenia": F.col("drug_text"), "Zalecenia": merge_text("recommendation", "note"),
        "Zabiegi": null(), "Inne": F.col("notes_text"),
        "NiezdolnoscOd": render_timestamp_text(F.col("_sl.date_from")),
        "NiezdolnoscDo": render_timestamp_text(F.col("_sl.date_to")),
        "RozpoznaniaICD10": null() if split_diagnoses else F.col("icd10_codes"),
        "RozpoznanieGlowneICD10": F.get(codes, 0) if split_diagnoses else null(),
        "RozpoznanieWspolistniejaceICD10": (F.when(F.size(codes) > 1, F.array_join(F.slice(codes, 2, F.size(codes)), ","))
                                            if split_diagnoses else null()),
        "RozpoznanieOpisowe": F.col("recognition_description"), "ProceduryICD9": F.col("icd9_codes"),
    }
    rules = [
        Rule("visit_missing", ERROR, F.col("id").isNull()),
        Rule("visit_rejected", ERROR, F.greatest(*[F.coalesce(r.broken, F.lit(False)) for r in visit_errors()])),
        Rule("issuer_missing", ERROR, F.col("doctor").isNull() & is_blank("d_pwz")),
        Rule("issue_date_missing", WARNING, issued.isNull(), F.col("date")),
    ]
    return finish("visit_cards", v, "id", rules, out)


def _address_struct(address: DataFrame) -> DataFrame:
    return address.select("id", F.struct(*ADDRESS_PARTS.values()).alias("a"))


def _address_out(group: Column, suffix: str) -> dict[str, Column]:
    out = {}
    for target, source in ADDRESS_PARTS.items():
        c = group[source]
        if source == "country":
            c = F.when(not_blank(c), c).otherwise(F.lit(DEFAULT_COUNTRY))
        out[f"{target}{suffix}"] = c
    return out


def _birth_date(c_ymd: str, c_other: str | None = None) -> Column:
    parts = [parse_date(c_ymd)]
    if c_other:
        parts += [parse_date(c_other), parse_dmy_date(c_other)]
    return F.date_format(F.coalesce(*parts), "yyyy-MM-dd")


def build_patients(src: dict[str, DataFrame], rights_ids: dict[str, str] | None = None,
                   identity_types: dict[str, str] = IDENTITY_TYPES, relations: dict[str, str] = RELATIONS) -> TargetResult:
    """Patients with both addresses, payer branch, guardian and identity document."""
    p = src["patient"]
    addr = _address_struct(src["address"])
    p = lookup(p, addr, "registration_address", {"_reg": "a"})
    p = lookup(p, addr, "residence_address", {"_res": "a"}, found="_res_found")
    p = lookup(p, src["insurance"], "insurance", {"ins_code": "code"})
    guardian_cols = {f"g_{c}": c for c in ("name", "surname", "sex", "birthdate", "pesel", "phone", "relation")}
    p = lookup(p, src["custodian"], "supervisor", guardian_cols, found="g_found")
    residence = F.when(F.col("_res_found"), F.col("_res")).otherwise(F.col("_reg"))
    rights = strip_ws("rights")
    active = F.lower(strip_ws("is_active"))
    deceased = F.when(active == "false", F.lit("1")).otherwise(F.lit("0"))
    out = {
        "InstalacjaId": null(), "IdImport": F.col("id"),
        "UprawnieniePacjentaId": recode(rights, rights_ids) if rights_ids else null(),
        "RodzajPacjenta": F.lit("1"), "Imie": F.col("name"), "Nazwisko": F.col("surname"), "Pesel": F.col("pesel"),
        "DataUrodzenia": _birth_date("birthdate", "date_of_birth"),
        "CzyUmarl": deceased, "DataZgonu": F.when(deceased == "1", render_timestamp_text("deceased_date")),
        "DrugieImie": F.col("second_name"), "NazwiskoRodowe": F.col("maiden_name"), "ImieOjca": F.col("father_name"),
        "NIP": F.col("employer_nip"), "Plec": recode(strip_ws("sex"), SEX_CODES), "Email": F.col("email"),
        "Telefon": F.col("telephone"), "TelefonDodatkowy": F.col("second_telephone"),
        "NumerDokumentuTozsamosci": F.col("identity_num"),
        "TypDokumentuTozsamosci": recode(F.lower(strip_ws("identity_type")), identity_types),
        "KrajDokumentuTozsamosciKod": first_available("country", default=DEFAULT_DOCUMENT_COUNTRY),
        "NrIdentyfikacyjnyUe": empty(), "MiejsceUrodzenia": F.col("place_of_birth"), "KodOddzialuNFZ": F.col("ins_code"),
        **_address_out(F.col("_reg"), "Zameldowanie"), **_address_out(residence, "Zamieszkanie"),
        "Uwagi": empty(), "Uchodzca": flag("is_refugee"), "VIP": flag("vip"),
        "UprawnieniePacjenta": F.when(rights == NO_RIGHTS, empty()).otherwise(blank_to_null(rights)),
        "ImieOpiekuna": F.col("g_name"), "NazwiskoOpiekuna": F.col("g_surname"),
        "PlecOpiekuna": recode(strip_ws("g_sex"), SEX_CODES), "DataUrodzeniaOpiekuna": _birth_date("g_birthdate"),
        "PeselOpiekuna": F.col("g_pesel"), "TelefonOpiekuna": F.col("g_phone"),
        "StopienPokrewienstwaOpiekuna": recode(F.lower(strip_ws("g_relation")), relations),
        "SprawdzUnikalnoscIdImportu": F.lit("1"), "SprawdzUnikalnoscPesel": F.lit("0"),
        "AktualizujPoPesel": F.lit("0"), "NumerPacjenta": F.col("user"),
    }
    rules = [
        Rule("id_missing", ERROR, F.col("id").isNull()),
        Rule("identity_missing", ERROR, is_blank("name") & is_blank("surname") & is_blank("pesel")),
        Rule("document_number_missing", ERROR, not_blank("identity_type") & is_blank("identity_num"),
             F.col("identity_type")),
        Rule("pesel_invalid", WARNING, not_blank("pesel") & ~pesel_valid("pesel"), F.col("pesel")),
        Rule("sex_unmapped", WARNING, not_blank("sex") & ~strip_ws("sex").isin(*SEX_CODES), F.col("sex")),
        Rule("phone_invalid", WARNING, not_blank("telephone") & ~phone_ok("telephone"), F.col("telephone")),
        Rule("email_invalid", WARNING, not_blank("email") & ~email_ok("email"), F.col("email")),
        Rule("postcode_invalid", WARNING, not_blank(F.col("_reg.postal_code")) & ~postcode_ok(F.col("_reg.postal_code"))),
        Rule("surname_too_long", ERROR, F.char_length("surname") > 100, F.col("surname")),
        Rule("death_date_missing", WARNING, (deceased == "1") & render_timestamp_text("deceased_date").isNull()),
        Rule("guardian_missing", WARNING, F.col("supervisor").isNotNull() & ~F.col("g_found"),
             F.col("supervisor")),
    ]
    return finish("patients", p, "id", rules, out)


def build_staff(src: dict[str, DataFrame], staff_types: dict[str, str] | None = None,
                physician_roles: tuple[str, ...] = PHYSICIAN_ROLES,
                non_medical_roles: tuple[str, ...] = NON_MEDICAL_ROLES) -> TargetResult:
    """Staff with user accounts, roles and specialty lists, of known specialties only where these are among the sources."""
    s = src["person"]
    user = src["user"]
    s = lookup(s, user, "user", {"u_first": "first_name", "u_last": "last_name", "u_email": "email",
                                 "u_login": "username"})
    s = exists_flag(s, "user", user, "id", "has_account")
    profile = src["profile"]
    specialties = (profile.select(F.col("id").alias("profile_id"),
                                  F.posexplode(F.coalesce("specialties", F.array().cast("array<bigint>")))
                                  .alias("pos", "specialty")))
    if "specialty" in src:
        specialties = specialties.join(src["specialty"].select(F.col("id").alias("specialty")), "specialty", "left_semi")
    spec_lists = ordered_list(specialties, "profile_id", ["pos"], F.col("specialty").cast("string"), "_s") \
        .select("profile_id", F.array_join("_s", ",").alias("spec_ids"))
    s = lookup(s, profile, "profile", {"role": "role"})
    s = s.join(spec_lists, F.col("profile") == F.col("profile_id"), "left")
    role = F.upper(strip_ws(F.coalesce(blank_to_null("profession_code"), F.col("role"))))
    staff_type = recode(role, staff_types) if staff_types else null()
    konto = F.when(F.col("has_account"), F.lit("1")).otherwise(F.lit("0"))
    out = {
        "InstalacjaId": null(), "IdImport": F.col("id"), "Imie": F.col("u_first"), "Nazwisko": F.col("u_last"),
        "Pesel": F.col("pesel"), "Email": F.col("u_email"), "Telefon": F.col("telephone"), "NPWZ": F.col("pwz"),
        "TytulNaukowyId": null(), "TytulNaukowyNazwa": F.col("academic_degree"), "TypPersoneluId": null(),
        "TypPersoneluNFZ": staff_type, "SpecjalizacjeIds": F.col("spec_ids"),
        "PersonelKierujacy": F.when(role.isin(*physician_roles), "1").otherwise("0"),
        "Konto": konto, "KontoLogin": F.col("u_login"), "NieWymagajZmianyHasla": F.lit("1"),
        "PracownikNiemedyczny": F.when(role.isin(*non_medical_roles), "1").otherwise("0"),
        "SprawdzUnikalnoscPesel": F.lit("1"), "SprawdzUnikalnoscNpwz": F.lit("1"),
        "SprawdzUnikalnoscLoginu": F.lit("1"), "ZachowajIdentyfikator": F.lit("0"), "Usunieto": flag("erased"),
    }
    rules = [
        Rule("id_missing", ERROR, F.col("id").isNull()),
        Rule("login_missing", ERROR, (konto == "1") & is_blank("u_login")),
        Rule("pesel_invalid", WARNING, not_blank("pesel") & ~pesel_valid("pesel"), F.col("pesel")),
        Rule("licence_invalid", WARNING, not_blank("pwz") & ~licence_ok("pwz"), F.col("pwz")),
    ]
    return finish("staff", s, "id", rules, out)


def build_permanent_drugs(src: dict[str, DataFrame], run_ts: str) -> TargetResult:
    """Long-term medications with patient identifiers, barcode and parsed dosage."""
    d = lookup(src["patientpermanentdrug"], src["patient"], "patient", {"p_pesel": "pesel"})
    d = lookup(d, src["ver"], "drug", {"ean13": "ean13"}, found="drug_found")
    barcode = F.when(F.col("drug").isNull(), F.col("composition")).otherwise(F.col("ean13"))
    out = {
        "InstalacjaId": null(), "PacjentId": null(), "PacjentIdImport": F.col("patient"), "PacjentPesel": F.col("p_pesel"),
        "PracownikId": null(), "PracownikIdImport": null(), "KodKreskowy": barcode, "DataZalecenia": F.lit(run_ts),
        "DataZakonczenia": null(), "Dawkowanie": F.col("recommendation"),
        "Ilosc": plain_decimal_text(dosage_number_text("dosation")), "RodzajIlosci": dosage_unit_code("dosation"),
        "KodOdplatnosci": F.col("payment"),
    }
    rules = [
        Rule("barcode_missing", ERROR, is_blank(barcode), barcode),
        Rule("patient_missing", ERROR, F.col("patient").isNull() & is_blank("p_pesel")),
        Rule("drug_dangling", WARNING, F.col("drug").isNotNull() & ~F.col("drug_found"), F.col("drug")),
        Rule("barcode_blank", WARNING, F.col("drug_found") & is_blank("ean13"), F.col("drug")),
    ]
    return finish("permanent_drugs", d, "id", rules, out)


def build_care_declarations(src: dict[str, DataFrame]) -> TargetResult:
    """Primary-care declarations with unit, patient, staff and guardian identifiers."""
    d = lookup(src["nfzdeclaration"], src["patient"], "patient", {"p_pesel": "pesel", "p_supervisor": "supervisor"})
    d = lookup(d, src["person"], "personnel", {"s_pwz": "pwz"})
    # Department keys are compared as text, whichever type each table holds them in.
    d = d.withColumn("_department", strip_ws(F.col("department").cast("string")))
    departments = src["office"].select(strip_ws(F.col("department").cast("string")).alias("department"))
    d = verified_reference(d, "_department", departments, "department", "unit")
    d = lookup(d, src["custodian"], "p_supervisor", {"g_pesel": "pesel"}, found="g_found")
    unit = F.col("unit")
    school = ["KodTypuPodopiecznego", "TypSzkolyId", "KodRodzajuSzkoly", "NazwaSzkoly", "PatronSzkoly",
              "RegonSzkoly", "UlicaSzkoly", "KodPocztowySzkoly", "KodGminySzkoly", "MiejscowoscSzkoly",
              "NrDomuSzkoly", "NrTelefonuSzkoly", "NrUmowyUbezpieczeniowej", "NIP"]
    out = {
        "InstalacjaId": null(), "IdImport": F.col("id"), "TypDeklaracjiPOZ": strip_ws("type"), "TypDeklaracjiPOZId": null(),
        "DataZlozenia": render_timestamp_text("creation_date"), "DataWygasniecia": render_timestamp_text("deletion_date"),
        "JednostkaId": null(), "JednostkaIdImport": unit, "PacjentId": null(), "PacjentIdImport": F.col("patient"),
        "PacjentPesel": F.col("p_pesel"), "TypPacjentaId": F.lit("1"), "PracownikId": null(),
        "PracownikIdImport": F.col("personnel"), "PracownikNPWZ": F.col("s_pwz"),
        "PeselOpiekuna": F.col("g_pesel"), "PeselOpiekuna2": null(), **{c: null() for c in school},
        "ProfilaktykaFluorkowa": F.lit("0"), "Komentarz": truncate("note", COMMENT_LIMIT),
    }
    rules = [
        Rule("id_missing", ERROR, F.col("id").isNull()),
        Rule("type_missing", ERROR, is_blank("type")),
        Rule("unit_missing", ERROR, unit.isNull(), F.col("department")),
        Rule("patient_missing", ERROR, F.col("patient").isNull() & is_blank("p_pesel")),
        Rule("guardian_missing", WARNING, F.col("p_supervisor").isNotNull() & ~F.col("g_found"),
             F.col("p_supervisor")),
        Rule("comment_truncated", WARNING, F.char_length("note") > COMMENT_LIMIT),
    ]
    return finish("care_declarations", d, "id", rules, out)


def build_units(src: dict[str, DataFrame]) -> TargetResult:
    """One unit per department: the office with the smallest id represents it; a blank name is rejected."""
    office = src["office"].select(F.col("department").cast("string").alias("department"), "id", "name", "active")
    units = (office.where(not_blank("department")).groupBy("department")
             .agg(F.min_by(F.struct("id", "name", "active"), F.col("id")).alias("_o"))
             .select("department", "_o.*"))
    active = F.when(F.col("active") == "True", "1").when(F.col("active") == "False", "0")
    out = {"IdImport": F.col("department"), "Nazwa": F.col("name"), "Aktywna": active, "IdWewnetrzny": F.col("id")}
    rules = [Rule("name_missing", ERROR, is_blank("name"), F.col("department"))]
    return finish("units", units, "department", rules, out)


def build_entitlement_documents(src: dict[str, DataFrame]) -> TargetResult:
    """Insurance entitlement documents, following document to insurance to patient."""
    d = lookup(src["insurancedocuments"], src["insurance"], "insurance",
               {"i_title": "permissions_title", "i_patient": "patient", "i_nfz": "id_nfz"})
    d = lookup(d, src["patient"], "i_patient", {"p_pesel": "pesel"})
    out = {
        "InstalacjaId": null(), "IdImport": F.col("id"), "KodDokumentu": F.col("document_name"),
        "KodUprawnienia": F.col("i_title"), "NazwaDokumentu": F.col("document_name"), "PacjentId": null(),
        "PacjentIdImport": F.col("i_patient"), "PacjentPesel": F.col("p_pesel"), "KodOddzialuNFZ": F.col("i_nfz"),
        "NIP": F.col("nip"), "DataOd": render_timestamp_text("valid_from"), "DataDo": render_timestamp_text("valid_to"),
        "DataWystawienia": F.coalesce(render_timestamp_text("set_date"), render_timestamp_text("receive_date")),
        "KodInstytucjiWystawiajacej": first_available("competent_institution", "issuer"),
        "NazwaInstytucjiWystawiajacej": first_available("issuing_authority", "issuer"),
        "Numer": F.col("document_number"), "TypOswiadczenia": empty(), "PodstawaOswiadczenia": F.col("permission_basis"),
        "PeselOpiekuna": empty(), "RodzajZezwoleniaLubOchrony": F.col("permission_type"),
        "InstytucjaWystawiajaca": null(), "EwusId": empty(),
    }
    rules = [
        Rule("id_missing", ERROR, F.col("id").isNull()),
        Rule("document_missing", ERROR, is_blank("document_name")),
        Rule("entitlement_missing", ERROR, is_blank("i_title"), F.col("insurance")),
        Rule("patient_missing", ERROR, F.col("i_patient").isNull() & is_blank("p_pesel")),
    ]
    return finish("entitlement_documents", d, "id", rules, out)


def build_vaccinations(src: dict[str, DataFrame]) -> TargetResult:
    """Vaccinations with patient and staff identifiers; the staff member is the vaccinator, else the person."""
    v = src["vaccination"].withColumn("_staff", F.coalesce("vaccinator", "person"))
    v = lookup(v, src["patient"], "patient", {"p_pesel": "pesel"})
    v = lookup(v, src["person"], "_staff", _person_cols("s_"))
    calendar = F.when(F.coalesce(strip_ws("vaccination_kind") == VACCINATION_FROM_CALENDAR, F.lit(False)), "1") \
        .otherwise("0")
    given = render_timestamp_text("datetime")
    dose = first_available("dose", "number_of_dose")
    out = {
        "InstalacjaId": null(), "IdImport": F.col("id"), "PacjentIdImport": F.col("patient"),
        "PacjentPesel": F.col("p_pesel"), "PracownikIdImport": F.col("_staff"), "PracownikNPWZ": F.col("s_pwz"),
        "PracownikPesel": F.col("s_pesel"), "Nazwa": F.col("drug"), "MiejscePodania": F.col("vaccination_site"),
        "NrSerii": F.col("vaccine_series"), "DataPodania": given,
        "DataWaznosci": render_timestamp_text("expiration_date"), "DrogaPodaniaId": null(),
        "CzyZKalendarza": calendar, "SzczepienieId": null(), "Dawka": dose,
    }
    rules = [
        Rule("date_missing", ERROR, given.isNull(), F.col("datetime")),
        Rule("patient_missing", ERROR, F.col("patient").isNull() & is_blank("p_pesel")),
        Rule("staff_missing", ERROR, F.col("_staff").isNull() & is_blank("s_pwz") & is_blank("s_pesel")),
        Rule("dose_missing", ERROR, (calendar == "1") & dose.isNull()),
        Rule("vaccine_unmapped", WARNING, F.lit(True)),
    ]
    return finish("vaccinations", v, "id", rules, out)
