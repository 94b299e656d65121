"""Employer enrolment load files: intake checks, request snapshot and rejects.

Employers send files named ``AO_GRP_PAF_<employer>_<MEN|HEB>_<yyyymmddHHMMSS>.csv``;
each row asks to enrol one employee. The jobs read the rows with a declared
schema, set malformed rows aside, keep one request per golden person and
employer site, and count rejects.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.functions.dates import not_ended, utc_date, valid_closed
from memberlens.functions.text import capitalise_words, tail_field
from memberlens.operators.identity import with_surrogate
from memberlens.operators.temporal import top_per_key
from memberlens.settings import TableSettings, resolve_as_of
from memberlens.sources.storage import read_current, replace_table
from memberlens.sources.tables import SCHEMAS, SourceTables

DUPLICATE_MARK = "DOUBLON"  # reject reason text of duplicate requests
NO_HR_ORGANISATION = "Z#"  # placeholder for a missing HR organisation


# ---------------------------------------------------------------- surrogate_lookup


def surrogate_lookup(files: DataFrame, golden: DataFrame) -> DataFrame:
    """Every load row once with the golden surrogate of its ``idkpep`` (-1 when none)."""
    return with_surrogate(files.select("nmfic", "idkpep", "noctracld", "siret", "hrdt"), golden)


def surrogate_lookup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return surrogate_lookup(t["enrolment_files"], t["golden_persons"])


SURROGATE_LOOKUP_SQL = """
SELECT f.nmfic, f.idkpep, f.noctracld, f.siret, f.hrdt, COALESCE(g.cdrkpep, -1) AS cdrkpep
FROM enrolment_files f LEFT JOIN golden_persons g ON g.idkpep = f.idkpep AND g.sttvld = 1
"""


# ---------------------------------------------------------------- file_name_fields


def file_name_columns(name: str | Column = "nmfic") -> list[Column]:
    """Sender prefix, employer group, request date and stamp cut from a file name.

    The date and stamp are read at fixed distances from the end of the name
    (the stamp and ``.csv`` always close it); a name too short yields only
    the characters that exist.
    """
    n = F.col(name) if isinstance(name, str) else name
    return [
        F.substring(n, 1, 2).alias("ao_fichier"),
        F.substring(n, 1, 17).alias("grpemp_paf"),
        tail_field(n, 18, 8).alias("dat_dde_aff"),
        tail_field(n, 18, 14).alias("hrdt_dde_aff"),
    ]


def file_name_fields(files: DataFrame) -> DataFrame:
    """Each distinct load-file name with its sender prefix, employer group, request date and stamp."""
    return files.select("nmfic").distinct().select("nmfic", *file_name_columns())


def file_name_fields_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return file_name_fields(SourceTables(spark, source_dir)["enrolment_files"])


def _tail_sql(width: int) -> str:
    return (
        f"CASE WHEN length(nmfic) - 17 >= 1 THEN substring(nmfic, length(nmfic) - 17, {width}) "
        f"ELSE substring(nmfic, 1, GREATEST(length(nmfic) - 17 + {width - 1}, 0)) END"
    )


FILE_NAME_FIELDS_SQL = f"""
SELECT nmfic, substring(nmfic, 1, 2) AS ao_fichier, substring(nmfic, 1, 17) AS grpemp_paf,
       {_tail_sql(8)} AS dat_dde_aff, {_tail_sql(14)} AS hrdt_dde_aff
FROM (SELECT DISTINCT nmfic FROM enrolment_files) x
"""


# ---------------------------------------------------------------- names_from_mail


def names_from_mail(files: DataFrame) -> DataFrame:
    """First and last name read from ``first.last@...`` work mails, capitalised."""
    mails = files.select("mail").filter(F.col("mail").isNotNull()).distinct()
    local = F.substring_index("mail", "@", 1)
    parts = F.split(local, r"\.", -1)
    first = F.substring_index(local, ".", 1)
    last = F.when(local.contains("."), F.element_at(parts, 2))

    def tidy(c: Column) -> Column:
        return capitalise_words(F.translate(c, "-", " "))

    return mails.select("mail", tidy(first).alias("first_name"), tidy(last).alias("last_name"))


def names_from_mail_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return names_from_mail(SourceTables(spark, source_dir)["enrolment_files"])


def _capitalise_sql(x: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all(lower({x}), '([\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+)'),"
        f" lambda w: upper(w[1]) || w[2:]), '')"
    )


NAMES_FROM_MAIL_SQL = f"""
WITH m AS (
  SELECT mail, split_part(mail, '@', 1) AS loc FROM (SELECT DISTINCT mail FROM enrolment_files WHERE mail IS NOT NULL) x)
SELECT mail,
       {_capitalise_sql("replace(split_part(loc, '.', 1), '-', ' ')")} AS first_name,
       CASE WHEN strpos(loc, '.') > 0 THEN {_capitalise_sql("replace(split_part(loc, '.', 2), '-', ' ')")} END AS last_name
FROM m
"""


# ---------------------------------------------------------------- enrolment_rejects_by_reason


def enrolment_rejects_by_reason(files: DataFrame) -> DataFrame:
    """Rejected or flagged rows per employer file group and normalised reason."""
    rejected = files.filter(F.col("mtfrejet").isNotNull() | ~F.col("stt").contains("OK"))
    return rejected.groupBy(
        F.substring("nmfic", 1, 17).alias("grpemp_paf"), F.upper(F.trim("mtfrejet")).alias("reason")
    ).agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("idkpep").alias("persons"))


def enrolment_rejects_by_reason_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrolment_rejects_by_reason(SourceTables(spark, source_dir)["enrolment_files"])


ENROLMENT_REJECTS_BY_REASON_SQL = """
SELECT substring(nmfic, 1, 17) AS grpemp_paf, UPPER(TRIM(mtfrejet)) AS reason, COUNT(*) AS rows,
       COUNT(DISTINCT idkpep) AS persons
FROM enrolment_files WHERE mtfrejet IS NOT NULL OR strpos(stt, 'OK') = 0
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- enrolment_request_snapshot

REQUEST_COLUMNS = [
    "cdrkpep", "codofrorg", "noctrcltpnr", "ao_fichier", "stt_preaff", "idkpep", "noctracld", "siren", "siret",
    "matsal", "noinsee", "nmusg", "nmnai", "pn", "datnai", "mail", "stt", "dat_hrdt_lafm", "dat_dde_aff",
    "hrdt_dde_aff", "codsoc", "orga_rh", "grpemp_paf",
]


def live_group_contracts(groups: DataFrame, as_of: dt.date) -> DataFrame:
    """Group contract rows valid at ``as_of``, active and not ended."""
    return groups.filter(valid_closed(as_of) & (F.col("codsttctr") == "VA") & not_ended(as_of, "datfineffpedctr"))


def enrolment_requests(files: DataFrame, groups: DataFrame, golden: DataFrame, as_of: dt.date) -> DataFrame:
    """One request per (golden id, employer site), OK rows first, with offer and surrogate.

    Duplicate-flagged rows and rows without a golden id are dropped first.
    Among a pair's rows an OK one wins, then the latest load; the group
    contract table is small and doesn't grow, so Spark broadcasts it and big
    employers never concentrate in one shuffle task.
    """
    kept = files.filter(
        F.col("idkpep").isNotNull()
        & (F.col("mtfrejet").isNull() | ~F.upper("mtfrejet").contains(DUPLICATE_MARK))
    ).withColumn("stt_preaff", F.when(F.col("stt").contains("OK"), "OK").otherwise("KO"))
    one = top_per_key(kept, ["idkpep", "siret"], [F.col("stt_preaff") == "OK", F.col("hrdt")])
    shaped = one.select(
        "*",
        *file_name_columns(),
        utc_date("hrdt").alias("dat_hrdt_lafm"),
        F.when(F.col("orga_rh").isNull() | (F.col("orga_rh") == ""), F.lit(NO_HR_ORGANISATION))
        .otherwise(F.col("orga_rh"))
        .alias("_orga"),
    ).drop("orga_rh").withColumnRenamed("_orga", "orga_rh")
    offers = live_group_contracts(groups, as_of).select(
        F.col("refunqctr").alias("_ref"), "codofrorg", "noctrcltpnr"
    )
    with_offer = shaped.join(offers, F.col("noctracld") == F.col("_ref"), "left")
    return with_surrogate(with_offer, golden).select(*REQUEST_COLUMNS)


def enrolment_request_snapshot(
    spark: SparkSession, tables: SourceTables, as_of: dt.date, settings: TableSettings | None = None
) -> DataFrame:
    """Replace the request snapshot table, laid out by surrogate, and read it back."""
    settings = settings or TableSettings()
    rows = enrolment_requests(tables["enrolment_files"], tables["group_contracts"], tables["golden_persons"], as_of)
    replace_table(spark, rows, settings, "enrolment_requests", layout="cdrkpep", hot_value=-1)
    return read_current(spark, settings, "enrolment_requests")


def enrolment_request_snapshot_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return enrolment_request_snapshot(spark, SourceTables(spark, source_dir), resolve_as_of(as_of))


ENROLMENT_REQUEST_KEYS_SQL = """
SELECT DISTINCT idkpep, siret, CASE WHEN MAX(CASE WHEN strpos(stt, 'OK') > 0 THEN 1 ELSE 0 END) = 1
                                    THEN 'OK' ELSE 'KO' END AS stt_preaff
FROM enrolment_files
WHERE idkpep IS NOT NULL AND (mtfrejet IS NULL OR strpos(UPPER(mtfrejet), 'DOUBLON') = 0)
GROUP BY idkpep, siret
"""


# ---------------------------------------------------------------- enrolment_files_ingest

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
FRENCH_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
FILE_STAMP = r"([0-9]{14})\.csv\z"


def _strict_date(c: Column, shape: str, pattern: str) -> Column:
    return F.when(c.rlike(shape), F.try_to_date(c, pattern))


def _stamp(name: Column) -> Column:
    """UTC timestamp of the 14 digits before ``.csv``; NULL when absent or not a real date-time."""
    digits = F.regexp_extract(name, FILE_STAMP, 1)

    def part(start: int, length: int) -> Column:
        return F.substring(digits, start, length).cast("int")

    real = F.try_make_timestamp(
        part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), part(13, 2).cast("decimal(16,6)"), F.lit("UTC")
    )
    return F.when((digits != "") & (part(13, 2) < 60), real)


def checked_enrolment_rows(files: DataFrame) -> DataFrame:
    """Load rows with parsed dates and stamp, and ``reason`` (NULL for a good row)."""
    dataff_date = _strict_date(F.col("dataff"), ISO_DATE, "yyyy-MM-dd")
    datnai = F.col("datnai")
    datnai_date = F.coalesce(
        _strict_date(datnai, ISO_DATE, "yyyy-MM-dd"), _strict_date(datnai, FRENCH_DATE, "dd/MM/yyyy")
    )
    parsed = files.select(
        "*", dataff_date.alias("dataff_date"), datnai_date.alias("datnai_date"), _stamp(F.col("nmfic")).alias("file_stamp")
    )
    reasons = F.concat_ws(
        "; ",
        F.when(F.col("dataff_date").isNull(), F.lit("dataff is not a date yyyy-MM-dd")),
        F.when(datnai.isNotNull() & F.col("datnai_date").isNull(), F.lit("datnai is not a date")),
        F.when(F.col("file_stamp").isNull(), F.lit("file name has no valid stamp")),
    )
    return parsed.withColumn("reason", F.when(reasons != "", reasons))


def enrolment_files_ingest(
    spark: SparkSession, source_dir: str, settings: TableSettings | None = None
) -> DataFrame:
    """Read load rows with the declared schema; write accepted rows and quarantine the rest.

    Both outputs come from one checked DataFrame; each write scans the input
    once more, which costs less than materialising a checked copy. Returns the
    accepted rows as written.
    """
    settings = settings or TableSettings()
    files = spark.read.schema(SCHEMAS["enrolment_files"]).parquet(f"{source_dir.rstrip('/')}/enrolment_files.parquet")
    checked = checked_enrolment_rows(files)
    good = checked.filter(F.col("reason").isNull()).drop("reason")
    bad = checked.filter(F.col("reason").isNotNull()).select(*files.columns, "reason")
    replace_table(spark, bad, settings, "enrolment_files_quarantine")
    replace_table(spark, good, settings, "enrolment_files_accepted")
    return read_current(spark, settings, "enrolment_files_accepted")


def enrolment_files_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrolment_files_ingest(spark, source_dir)


ENROLMENT_FILES_ACCEPTED_SQL = r"""
WITH p AS (
  SELECT *,
    CASE WHEN regexp_full_match(dataff, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(dataff, '%Y-%m-%d') AS DATE) END AS dataff_date,
    COALESCE(CASE WHEN regexp_full_match(datnai, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(datnai, '%Y-%m-%d') AS DATE) END,
             CASE WHEN regexp_full_match(datnai, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                  THEN CAST(try_strptime(datnai, '%d/%m/%Y') AS DATE) END) AS datnai_date,
    try_strptime(regexp_extract(nmfic, '([0-9]{14})\.csv$', 1), '%Y%m%d%H%M%S') AS file_stamp
  FROM enrolment_files)
SELECT * FROM p
WHERE dataff_date IS NOT NULL AND (datnai IS NULL OR datnai_date IS NOT NULL) AND file_stamp IS NOT NULL
"""
