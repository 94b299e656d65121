"""Contact data: main mails, golden addresses and where the two systems disagree.

The source system keeps mails and phones in ``src_contacts`` (one row per
event, the placeholder person holding a tenth of them); the golden register
keeps mails and postal addresses as arrays inside each person row. Picking a
person's current value is a per-key top-1: array entries are ranked inside the
row (no shuffle), source rows through a partial aggregation, so the
placeholder person is reduced map-side before any exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.functions.dates import lit_date, valid_closed, valid_open_end
from memberlens.functions.text import mail_shape_ok, normalise_town, upper_trim
from memberlens.operators import identity as ident
from memberlens.operators.temporal import best_element, best_elements, desc_nulls_first, top_per_key
from memberlens.plans.validity import latest_main_insured, not_removed
from memberlens.settings import resolve_as_of
from memberlens.sources.storage import stored
from memberlens.sources.tables import SourceTables

MAIL = "MAIL"  # contact nature of mails
MAIN_MAIL = "MPCP"  # contact type of the main mail
GOLDEN_MAIL_TYPES = ["PE", "PR"]  # personal and professional golden mails
ADDRESS_TYPES = ["CO", "HA"]  # correspondence and home golden addresses


def _entry_valid(e: Column, as_of: dt.date, start: str, end: str) -> Column:
    """Array entry valid on its technical range and on ``start``..``end`` (NULL end open)."""
    d = lit_date(as_of)
    return (e["datdebvld"] <= d) & (d <= e["datfinvld"]) & (e[start] <= d) & (e[end].isNull() | (d <= e[end]))


# ---------------------------------------------------------------- normalised_main_mail


def main_mails(contacts: DataFrame, as_of: dt.date) -> DataFrame:
    """Current main mail per source person: latest event (NULL first), then latest start.

    ``mail`` is upper-cased and trimmed. Remaining ties go to the greater
    mail, so a run is repeatable.
    """
    rows = contacts.filter(
        (F.col("nature_coordonnee") == MAIL)
        & (F.col("type_coordonnee") == MAIN_MAIL)
        & valid_open_end(as_of, "date_deb_effet", "date_fin_effet")
    ).select("num_personne", "num_evenement", "date_deb_effet", upper_trim("valeur_coordonnee").alias("mail"))
    rank = [*desc_nulls_first(F.col("num_evenement")), F.col("date_deb_effet"), F.col("mail")]
    return top_per_key(rows, ["num_personne"], rank).select("num_personne", "mail")


def normalised_main_mail_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return main_mails(SourceTables(spark, source_dir)["src_contacts"], resolve_as_of(as_of))


NORMALISED_MAIN_MAIL_SQL = """
SELECT num_personne, mail FROM (
  SELECT num_personne, UPPER(TRIM(valeur_coordonnee)) AS mail,
         ROW_NUMBER() OVER (PARTITION BY num_personne
                            ORDER BY num_evenement DESC NULLS FIRST, date_deb_effet DESC,
                                     UPPER(TRIM(valeur_coordonnee)) DESC NULLS LAST) AS rn
  FROM src_contacts
  WHERE nature_coordonnee = 'MAIL' AND type_coordonnee = 'MPCP' AND date_deb_effet <= DATE '{as_of}'
    AND (date_fin_effet IS NULL OR DATE '{as_of}' <= date_fin_effet)) x
WHERE rn = 1
"""


# ---------------------------------------------------------------- members_without_mail


def members_without_mail(insured: DataFrame, contacts: DataFrame, as_of: dt.date) -> DataFrame:
    """Open main insured (latest row, not removed) without any mail row (one row)."""
    holders = latest_main_insured(insured).filter(not_removed(as_of)).select("num_personne").distinct()
    with_mail = contacts.filter(F.col("nature_coordonnee") == MAIL).select("num_personne").distinct()
    return holders.join(with_mail, "num_personne", "left_anti").agg(F.count(F.lit(1)).alias("volume"))


def members_without_mail_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return members_without_mail(t["src_insured"], t["src_contacts"], resolve_as_of(as_of))


MEMBERS_WITHOUT_MAIL_SQL = """
WITH ins AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY site, num_ctr_indiv, rang
                                 ORDER BY num_ope_niv_2 DESC NULLS FIRST, num_ope_niv_1 ASC) AS rn
    FROM src_insured WHERE rang = 1) x
  WHERE rn = 1 AND (date_dern_radiation IS NULL OR date_dern_radiation >= DATE '{as_of}'))
SELECT COUNT(DISTINCT num_personne) AS volume FROM ins
WHERE num_personne NOT IN (SELECT num_personne FROM src_contacts WHERE nature_coordonnee = 'MAIL')
"""


# ---------------------------------------------------------------- mismatch_mail


def golden_mail(mails: Column, as_of: dt.date) -> Column:
    """Best current PE/PR mail of a golden person (upper-cased, trimmed), NULL when none.

    Latest mail start first, then latest technical start, then latest
    capture time; equal ranks go to the greater mail.
    """
    best = best_element(
        mails,
        lambda m: m["typem"].isin(GOLDEN_MAIL_TYPES) & _entry_valid(m, as_of, "datdebadreml", "datfineffeml"),
        [lambda m: m["datdebadreml"], lambda m: m["datdebvld"], lambda m: m["datcso"], lambda m: upper_trim(m["adrmsg"])],
    )
    return F.struct(upper_trim(best["adrmsg"]).alias("mail"), best.isNotNull().alias("present"))


def golden_mails_by_contract_id(golden: DataFrame, matches: DataFrame, as_of: dt.date) -> DataFrame:
    """(num_acc, mail_kpep) for every contract-side id of a valid golden person with a mail."""
    persons = (
        golden.filter(valid_closed(as_of) & F.col("idkpep").startswith(ident.GOLDEN_PREFIX))
        .select("idkpep", golden_mail(F.col("mails"), as_of).alias("_m"))
        .filter(F.col("_m.present"))
        .select("idkpep", F.col("_m.mail").alias("mail_kpep"))
    )
    pers = (
        matches.filter((F.col("source_system") == ident.GOLDEN_SYSTEM) & valid_closed(as_of))
        .select(F.col("id_source").alias("idkpep"), "target_record")
        .distinct()
    )
    ai = ident.contract_side_rows(matches, as_of).select(F.col("id_source").alias("num_acc"), "target_record").distinct()
    return persons.join(pers, "idkpep").join(ai, "target_record").select("num_acc", "mail_kpep").distinct()


def mail_mismatches(golden: DataFrame, matches: DataFrame, contacts: DataFrame, as_of: dt.date) -> DataFrame:
    """Contract-side ids with a main mail on both sides that equals none of the golden mails."""
    source = main_mails(contacts, as_of).select(F.col("num_personne").cast("string").alias("num_acc"), "mail")
    kpep = golden_mails_by_contract_id(golden, matches, as_of)
    return (
        source.join(kpep, "num_acc")
        .groupBy("num_acc")
        .agg(F.max(F.coalesce(F.col("mail") == F.col("mail_kpep"), F.lit(False))).alias("_agrees"))
        .filter(~F.col("_agrees"))
        .select("num_acc")
    )


def mismatch_mail(golden: DataFrame, matches: DataFrame, contacts: DataFrame, as_of: dt.date) -> DataFrame:
    """Number of contract-side ids whose main mail equals none of their golden mails (one row)."""
    return mail_mismatches(golden, matches, contacts, as_of).agg(F.count(F.lit(1)).alias("volume"))


def mismatch_mail_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return mismatch_mail(t["golden_persons"], t["krup_matches"], t["src_contacts"], resolve_as_of(as_of))


MISMATCH_MAIL_SQL = """
WITH m AS (
  SELECT g.idkpep, UPPER(TRIM(e.adrmsg)) AS mail_kpep,
         ROW_NUMBER() OVER (PARTITION BY g.idkpep
                            ORDER BY e.datdebadreml DESC NULLS LAST, e.datdebvld DESC NULLS LAST,
                                     e.datcso DESC NULLS LAST, UPPER(TRIM(e.adrmsg)) DESC NULLS LAST) AS rn
  FROM golden_persons g, UNNEST(g.mails) AS u(e)
  WHERE g.datdebvld <= DATE '{as_of}' AND DATE '{as_of}' <= g.datfinvld AND g.idkpep LIKE 'KPEP%'
    AND e.typem IN ('PE', 'PR') AND e.datdebvld <= DATE '{as_of}' AND DATE '{as_of}' <= e.datfinvld
    AND e.datdebadreml <= DATE '{as_of}' AND (e.datfineffeml IS NULL OR DATE '{as_of}' <= e.datfineffeml)),
kpep AS (
  SELECT DISTINCT a.id_source AS num_acc, m.mail_kpep
  FROM m JOIN krup_matches p ON p.id_source = m.idkpep AND p.source_system = 'PERS'
        AND p.datdebvld <= DATE '{as_of}' AND DATE '{as_of}' <= p.datfinvld
  JOIN krup_matches a ON a.target_record = p.target_record AND a.source_system = 'RC-CTR'
        AND a.datdebvld <= DATE '{as_of}' AND DATE '{as_of}' <= a.datfinvld
  WHERE m.rn = 1),
ai AS (
  SELECT CAST(num_personne AS VARCHAR) AS num_acc, mail FROM ({main_mail}) x)
SELECT COUNT(DISTINCT ai.num_acc) AS volume
FROM ai
WHERE ai.num_acc IN (SELECT num_acc FROM kpep)
  AND NOT EXISTS (SELECT 1 FROM kpep k WHERE k.num_acc = ai.num_acc AND k.mail_kpep = ai.mail)
""".replace("{main_mail}", NORMALISED_MAIN_MAIL_SQL)


# ---------------------------------------------------------------- contact_quality_by_site


def contact_quality_by_site(contacts: DataFrame, as_of: dt.date) -> DataFrame:
    """Per site: persons with contacts, with a well-formed main mail, with a bad mail.

    Flags are first reduced per (site, person), then summed per site: two
    ordinary aggregations instead of three distinct counts.
    """
    rows = contacts.filter(valid_open_end(as_of, "date_deb_effet", "date_fin_effet"))
    is_mail = F.col("nature_coordonnee") == MAIL
    ok = mail_shape_ok("valeur_coordonnee")
    per_person = rows.groupBy("site", "num_personne").agg(
        F.max(F.when(is_mail & (F.col("type_coordonnee") == MAIN_MAIL) & ok, 1).otherwise(0)).alias("main"),
        F.max(F.when(is_mail & ~ok, 1).otherwise(0)).alias("bad"),
    )
    return per_person.groupBy("site").agg(
        F.count(F.lit(1)).alias("persons"),
        F.sum("main").cast("long").alias("with_main_mail"),
        F.sum("bad").cast("long").alias("bad_mail"),
    )


def contact_quality_by_site_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return contact_quality_by_site(SourceTables(spark, source_dir)["src_contacts"], resolve_as_of(as_of))


CONTACT_QUALITY_BY_SITE_SQL = """
WITH r AS (
  SELECT site, num_personne, nature_coordonnee, type_coordonnee,
         COALESCE(regexp_full_match(TRIM(valeur_coordonnee), '[^@ ]+@[^@ ]+'), FALSE) AS ok
  FROM src_contacts
  WHERE date_deb_effet <= DATE '{as_of}' AND (date_fin_effet IS NULL OR DATE '{as_of}' <= date_fin_effet))
SELECT site, COUNT(DISTINCT num_personne) AS persons,
       COUNT(DISTINCT CASE WHEN nature_coordonnee = 'MAIL' AND type_coordonnee = 'MPCP' AND ok THEN num_personne END)
         AS with_main_mail,
       COUNT(DISTINCT CASE WHEN nature_coordonnee = 'MAIL' AND NOT ok THEN num_personne END) AS bad_mail
FROM r GROUP BY site
"""


# ---------------------------------------------------------------- best_golden_address


def _address_rank(as_of: dt.date) -> tuple:
    """Which address entries count at ``as_of``, and in what order: latest effect start, latest capture, CO before HA."""
    return (
        lambda a: a["typadr"].isin(ADDRESS_TYPES) & _entry_valid(a, as_of, "datdebeffutl", "datfineffutl"),
        [lambda a: a["datdebeffutl"], lambda a: a["datcso"], lambda a: a["typadr"] == "CO"],
    )


def best_address(addresses: Column, as_of: dt.date) -> Column:
    """Best current CO/HA address entry."""
    return best_element(addresses, *_address_rank(as_of))


def best_addresses(addresses: Column, as_of: dt.date) -> Column:
    """All current CO/HA address entries that tie for the best."""
    return best_elements(addresses, *_address_rank(as_of))


def best_golden_address(golden: DataFrame, as_of: dt.date) -> DataFrame:
    """Current postal address of each golden person valid at ``as_of`` (latest correspondence or home)."""
    best = golden.filter(valid_closed(as_of)).select("idkpep", best_address(F.col("postal_addresses"), as_of).alias("a"))
    return best.filter(F.col("a").isNotNull()).select(
        "idkpep", "a.typadr", "a.novoi", "a.libvoi", "a.codptl", "a.loc", "a.datdebeffutl"
    )


def best_golden_address_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return best_golden_address(SourceTables(spark, source_dir)["golden_persons"], resolve_as_of(as_of))


BEST_GOLDEN_ADDRESS_SQL = """
SELECT idkpep, typadr, novoi, libvoi, codptl, loc, datdebeffutl FROM (
  SELECT g.idkpep, e.*, ROW_NUMBER() OVER (
           PARTITION BY g.idkpep
           ORDER BY e.datdebeffutl DESC, e.datcso DESC NULLS LAST, (e.typadr = 'CO') DESC,
                    e.codpysptl DESC NULLS LAST, e.novoi DESC NULLS LAST, e.libvoi DESC NULLS LAST,
                    e.codptl DESC NULLS LAST, e.loc DESC NULLS LAST) AS rn
  FROM golden_persons g, UNNEST(g.postal_addresses) AS u(e)
  WHERE g.datdebvld <= DATE '{as_of}' AND DATE '{as_of}' <= g.datfinvld AND e.typadr IN ('CO', 'HA')
    AND e.datdebvld <= DATE '{as_of}' AND DATE '{as_of}' <= e.datfinvld
    AND e.datdebeffutl <= DATE '{as_of}' AND (e.datfineffutl IS NULL OR DATE '{as_of}' <= e.datfineffutl)) x
WHERE rn = 1
"""


# ---------------------------------------------------------------- normalised_town


def normalised_towns(golden: DataFrame) -> DataFrame:
    """Every distinct town spelling of the golden addresses with its comparison form."""
    locs = golden.select(F.explode("postal_addresses").alias("a")).select(F.col("a.loc").alias("loc")).distinct()
    return locs.select("loc", normalise_town("loc").alias("town"))


def normalised_town_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return normalised_towns(SourceTables(spark, source_dir)["golden_persons"])


NORMALISED_TOWN_SQL = """
SELECT loc, TRIM(replace(regexp_replace(replace(UPPER(loc), 'CEDEX', ''), '[0-9]', '', 'g'), '-', ' ')) AS town
FROM (SELECT DISTINCT e.loc FROM golden_persons g, UNNEST(g.postal_addresses) AS u(e)) x
"""


# ---------------------------------------------------------------- mismatch_address

# Contract-side postal addresses, as the source system keeps them: explicit
# addresses (usage 'ADSO' is the mailing address) and implicit ones (usage
# TEMP, DOM, ...). ``lib_cedex`` is the CEDEX office or routing label.
CONTRACT_ADDRESS_SCHEMA = (
    "num_personne long, origin string, usage string, lib_voie string, code_postal string, "
    "lib_localite string, lib_cedex string, date_deb_effet date, date_fin_effet date, changed_at timestamp"
)
EXPLICIT, IMPLICIT = "explicit", "implicit"
MAILING_USAGE = "ADSO"  # explicit address used for mail
IMPLICIT_PRIORITY = {"TEMP": 2, "DOM": 1}  # temporary before home before any other usage
FAR_END = dt.date(2999, 12, 31)  # open end of a contract-side address


def best_contract_rows(addresses: DataFrame, as_of: dt.date) -> DataFrame:
    """Best current contract-side address per person.

    An explicit mailing address wins over any implicit one; among implicit
    ones temporary beats home beats the rest; then the latest start and the
    latest change.
    """
    d = F.lit(as_of)
    current = addresses.filter(
        (F.col("date_deb_effet") <= d)
        & (d <= F.coalesce("date_fin_effet", F.lit(FAR_END)))
        & ((F.col("origin") == IMPLICIT) | ((F.col("origin") == EXPLICIT) & (F.col("usage") == MAILING_USAGE)))
    )
    priority = F.lit(0)
    for usage, rank in IMPLICIT_PRIORITY.items():
        priority = F.when(F.col("usage") == usage, F.lit(rank)).otherwise(priority)
    return top_per_key(
        current, ["num_personne"], [F.col("origin") == EXPLICIT, priority, F.col("date_deb_effet"), F.col("changed_at")]
    )


def best_contract_addresses(addresses: DataFrame, as_of: dt.date) -> DataFrame:
    """Best current contract-side address per person, in comparison form.

    Street and town lose NULLs to ''; the postcode of an
    explicit address loses NULL to '', that of an implicit one loses '@' to ''
    but keeps NULL (which then agrees with nothing).
    """
    best = best_contract_rows(addresses, as_of)
    postcode = F.when(F.col("origin") == EXPLICIT, F.coalesce("code_postal", F.lit(""))).otherwise(
        F.when(F.col("code_postal") == "@", F.lit("")).otherwise(F.col("code_postal"))
    )
    town = F.when(F.coalesce("lib_cedex", F.lit("")) != "", F.col("lib_cedex")).otherwise(F.coalesce("lib_localite", F.lit("")))
    return best.select(
        F.col("num_personne").cast("string").alias("num_acc"),
        F.lower(F.trim(F.coalesce("lib_voie", F.lit("")))).alias("street"),
        postcode.alias("postcode"),
        normalise_town(town).alias("town"),
    )


def golden_addresses_by_contract_id(golden: DataFrame, matches: DataFrame, as_of: dt.date) -> DataFrame:
    """(num_acc, street, postcode, town) of the best address of each bridged golden person."""
    best = best_golden_address(golden.filter(F.col("idkpep").startswith(ident.GOLDEN_PREFIX)), as_of).select(
        "idkpep",
        F.lower(F.trim(F.coalesce("libvoi", F.lit("")))).alias("street"),
        F.coalesce("codptl", F.lit("")).alias("postcode"),
        normalise_town(F.coalesce("loc", F.lit(""))).alias("town"),
    )
    pers = (
        matches.filter((F.col("source_system") == ident.GOLDEN_SYSTEM) & valid_closed(as_of))
        .select(F.col("id_source").alias("idkpep"), "target_record")
        .distinct()
    )
    ai = ident.contract_side_rows(matches, as_of).select(F.col("id_source").alias("num_acc"), "target_record").distinct()
    return best.join(pers, "idkpep").join(ai, "target_record").select("num_acc", "street", "postcode", "town").distinct()


def address_mismatches(golden: DataFrame, matches: DataFrame, addresses: DataFrame, as_of: dt.date) -> DataFrame:
    """Contract-side ids whose best address agrees with none of their golden addresses.

    Only ids with an address on both sides are compared; agreeing means the
    same street (case and surrounding spaces ignored), postcode and
    normalised town.
    """
    source = best_contract_addresses(addresses, as_of)
    kpep = golden_addresses_by_contract_id(golden, matches, as_of).withColumnRenamed("street", "g_street") \
        .withColumnRenamed("postcode", "g_postcode").withColumnRenamed("town", "g_town")
    same = (
        (F.col("street") == F.col("g_street")) & (F.col("postcode") == F.col("g_postcode")) & (F.col("town") == F.col("g_town"))
    )
    return (
        source.join(kpep, "num_acc")
        .groupBy("num_acc")
        .agg(F.max(F.coalesce(same, F.lit(False))).alias("_agrees"))
        .filter(~F.col("_agrees"))
        .select("num_acc")
    )


def mismatch_address(golden: DataFrame, matches: DataFrame, addresses: DataFrame, as_of: dt.date) -> DataFrame:
    """Number of contract-side ids whose best address agrees with no golden address (one row)."""
    return address_mismatches(golden, matches, addresses, as_of).agg(F.count(F.lit(1)).alias("volume"))


def contract_addresses(addresses: DataFrame) -> DataFrame:
    """Addresses of the source system in the form of ``CONTRACT_ADDRESS_SCHEMA``, with the house number."""
    origin = F.when(F.col("genre_adresse") == "EXP", EXPLICIT).when(F.col("genre_adresse") == "IMP", IMPLICIT)
    return addresses.select(
        "num_personne", origin.alias("origin"), F.col("usage_adresse").alias("usage"), "lib_voie", "code_postal", "lib_localite",
        F.col("lib_localite_cedex").alias("lib_cedex"), "date_deb_effet", "date_fin_effet", F.col("date_chgt").alias("changed_at"),
        "num_voie",
    )


def mismatch_address_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return mismatch_address(t["golden_persons"], t["krup_matches"], contract_addresses(t["src_addresses"]), resolve_as_of(as_of))


# ---------------------------------------------------------------- address_agreement


def address_words(number: str, street: str) -> Column:
    """Distinct lower-cased runs of letters and digits in the house number and street."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(F.concat_ws(" ", F.col(number).cast("string"), street)), F.lit(r"([\p{L}\p{N}]+)"), 1)
    )


def address_agreement(golden: DataFrame, matches: DataFrame, addresses: DataFrame, as_of: dt.date) -> DataFrame:
    """How well each insured's street address agrees with the one in the golden register, from 0 to 1.

    Compared are the addresses that :func:`mismatch_address` compares. A word
    weighs the more the fewer contract-side addresses hold it; the score is
    the weight of the shared words over that of all words of both. It doesn't
    depend on case, punctuation, order or repetition. Without any word it is
    0; if a golden person has several first addresses, the best score counts.
    """
    own = best_contract_rows(addresses, as_of).select(
        "num_personne", F.col("num_personne").cast("string").alias("ai_id"), address_words("num_voie", "lib_voie").alias("own")
    )
    kept = golden.filter(valid_closed(as_of) & F.col("idkpep").startswith(ident.GOLDEN_PREFIX))
    entries = kept.select("idkpep", F.posexplode(best_addresses(F.col("postal_addresses"), as_of)).alias("entry", "a"))
    entries = entries.select("idkpep", "entry", "a.novoi", "a.libvoi").select("idkpep", "entry", address_words("novoi", "libvoi").alias("other"))
    bridge = ident.identity_bridge(matches, as_of).select("ai_id", F.col("golden_id").alias("idkpep")).distinct()
    pairs = stored(bridge.join(own, "ai_id").join(entries, "idkpep"), "address-pairs")
    held = pairs.select("num_personne", F.explode("own").alias("word")).distinct().groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    persons = pairs.select("num_personne").distinct().count()
    words = pairs.select(
        "num_personne", "idkpep", "entry", F.explode_outer(F.array_union("own", "other")).alias("word"),
        F.array_intersect("own", "other").alias("shared"),
    ).withColumn("shared", F.array_contains("shared", F.col("word")))
    weight = F.when(F.col("word").isNotNull(), F.log1p(persons / (F.coalesce("n", F.lit(0)) + 1)))
    scored = words.join(held, "word", "left").groupBy("num_personne", "idkpep", "entry").agg(
        (F.coalesce(F.sum(F.when(F.col("shared"), weight)), F.lit(0.0)) / F.sum(weight)).alias("score")
    )
    return scored.groupBy("num_personne", "idkpep").agg(F.least(F.coalesce(F.max("score"), F.lit(0.0)), F.lit(1.0)).alias("score"))


def address_agreement_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return address_agreement(t["golden_persons"], t["krup_matches"], contract_addresses(t["src_addresses"]), resolve_as_of(as_of))
