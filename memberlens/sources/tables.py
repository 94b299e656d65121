"""Declared schemas of the input tables and their readers.

Two systems hold the same people: the contract lake (``lake_*``,
``group_contracts``, text keys) and the contract source system (``src_*``,
integer keys). Identity matching (``krup_*``) ties both to golden persons
(``golden_persons``). Reading with a declared schema avoids schema inference
over many files and pins the types the jobs rely on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DateType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


GOLDEN_MAIL = _schema(
    ("adrmsg", S), ("typem", S), ("datdebadreml", D), ("datfineffeml", D),
    ("datcso", TS), ("datdebvld", D), ("datfinvld", D),
)

GOLDEN_ADDRESS = _schema(
    ("typadr", S), ("codpysptl", S), ("novoi", I), ("libvoi", S), ("codptl", S), ("loc", S),
    ("datdebeffutl", D), ("datfineffutl", D), ("datcso", TS), ("datdebvld", D), ("datfinvld", D),
)

SCHEMAS: dict[str, T.StructType] = {
    "krup_matches": _schema(
        ("id_source", S), ("source_system", S), ("target_record", S), ("compagny_code", S),
        ("sttvld", I), ("datdebvld", D), ("datfinvld", D),
    ),
    "krup_links": _schema(
        ("idesrc1", S), ("idesrc2", S), ("syssrc1", S), ("syssrc2", S), ("codsoc", S),
    ),
    "golden_persons": _schema(
        ("idkpep", S), ("cdrkpep", L), ("sttvld", I), ("nmusg", S), ("nmptr", S), ("pnusu", S),
        ("datnai", D), ("datdebvld", D), ("datfinvld", D),
        ("mails", T.ArrayType(GOLDEN_MAIL, True)),
        ("postal_addresses", T.ArrayType(GOLDEN_ADDRESS, True)),
    ),
    "lake_insured": _schema(
        ("refunqctr", S), ("refsrcper", S), ("codsoc", S), ("idrefapl", S), ("codtypas", S),
        ("rgas", I), ("etaas", S), ("datdebvld", D), ("datfinvld", D), ("dateffprrah", D),
        ("dateffderrad", D),
    ),
    "lake_contracts": _schema(
        ("refunqctr", S), ("noctr1dv", S), ("noctrclt", S), ("codofrorg", S), ("codsoc", S),
        ("idrefapl", S), ("codsttctr", S), ("indinv", S), ("datsscctr", TS), ("datfinctr", TS),
        ("datdebvld", D), ("datfinvld", D),
    ),
    "group_contracts": _schema(
        ("noctrclt", S), ("refunqctr", S), ("cdrrefunqctr", L), ("noctrcltpnr", S),
        ("codnatctr", S), ("codofrorg", S), ("codsoc", S), ("idrefapl", S), ("codsttctr", S),
        ("dateffprrssc", D), ("datfineffpedctr", D), ("datdebvld", D), ("datfinvld", D),
    ),
    "lake_persons": _schema(
        ("refsrcper", S), ("idrefapl", S), ("cvl", S), ("sex", S), ("nmusg", S), ("nmnai", S),
        ("pnusu", S), ("datnai", D), ("noinsee", S), ("clenoinsee", S), ("datdebvld", D),
        ("datfinvld", D),
    ),
    "src_insured": _schema(
        ("num_ctr_indiv", L), ("num_personne", L), ("type_assure", S), ("code_etat", S),
        ("site", S), ("rang", I), ("num_ope_niv_1", L), ("num_ope_niv_2", L),
        ("date_prem_adhesion", D), ("date_dern_radiation", D),
    ),
    "src_contract_versions": _schema(
        ("num_ctr_indiv", L), ("etat_contrat", S), ("ind_invalid", S), ("offre", S),
        ("entite_rattachement", S), ("centre_gestion", S), ("motif_resiliation", S), ("site", S),
        ("num_ope_niv_1", L), ("date_maj_dwh", TS), ("date_invalid_dwh", D), ("datapp", D),
    ),
    "src_operations": _schema(
        ("num_ctr_indiv", L), ("code_acte_gest", S), ("etat_ope", S), ("type_ope", S),
        ("num_ope_niv_0", L), ("ope_ann", L), ("code_soc_appart", S), ("date_cre", TS),
    ),
    "src_contacts": _schema(
        ("num_personne", L), ("site", S), ("nature_coordonnee", S), ("type_coordonnee", S),
        ("valeur_coordonnee", S), ("num_evenement", L), ("date_deb_effet", D),
        ("date_fin_effet", D),
    ),
    "enrolment_files": _schema(
        ("nmfic", S), ("stt", S), ("idkpep", S), ("noctracld", S), ("siren", S), ("siret", S),
        ("matsal", S), ("noinsee", S), ("nmusg", S), ("nmnai", S), ("pn", S), ("datnai", S),
        ("mail", S), ("hrdt", TS), ("codsoc", S), ("orga_rh", S), ("mtfrejet", S), ("dataff", S),
    ),
    "employees": _schema(
        ("num_sit", L), ("idesal", L), ("refsrcper", S), ("codsoc", S), ("siretemp", S), ("etaetb", S), ("matrh", S),
        ("orgrh", S), ("nirsal", S), ("mailemp", S), ("datdebsal", D), ("datfinsal", D), ("datdebdetsal", D),
        ("datfindetsal", D), ("datdebvld", D), ("datfinvld", D),
    ),
    "enrolment_steps": _schema(
        ("num_enr", L), ("typenr", S), ("noctrclt", S), ("codsoc", S), ("datdebvld", D), ("datfinvld", D),
        ("refsrcper", S), ("idesal", L), ("iderefapl", S), ("sttaff", S), ("datdebsttaff", D), ("datfinsttaff", D),
        ("codsttdmedisp", S), ("sttdisp", S), ("datenr", D), ("datdeb", D), ("datfin", D), ("datvld", D), ("statut", S),
        ("date_creation", TS), ("date_attente_lotissement", TS), ("date_lotissement", D), ("date_publication", TS),
        ("nature_contrat", S), ("codofr", S), ("datgestaffil", TS), ("datapp", TS), ("ideoppbesn", L), ("codfambesn", S),
        ("codsttoppbesn", S), ("codmtfcltoppbesn", S), ("hrdtsttoppbesn", TS), ("avenant", T.BooleanType()),
    ),
    "pers_persons": _schema(
        ("refsrcper", S), ("noinsee", S), ("nmusg", S), ("nmnai", S), ("pnusu", S), ("datnai", D), ("datdebvld", D),
        ("datfinvld", D),
    ),
    "src_addresses": _schema(
        ("num_adr", L), ("num_personne", L), ("genre_adresse", S), ("usage_adresse", S), ("num_voie", S), ("lib_voie", S),
        ("code_postal", S), ("lib_localite", S), ("lib_localite_cedex", S), ("code_soc_appart", S), ("date_deb_effet", D),
        ("date_fin_effet", D), ("date_chgt", TS),
    ),
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


class SourceTables:
    """Lazy access to the input tables of one folder: ``tables["src_operations"]``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.source_dir, name)
        return self._frames[name]
