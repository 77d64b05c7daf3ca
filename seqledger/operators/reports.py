"""One-row-per-sample reports pivoted from the store.

A report is data: which analysis and sheet attributes feed which columns, the
output order, and which columns keep repeated values. Building one:

1. pivot analysis entities and sheet entities to one row each;
2. keep the analysis entities of the requested run(s);
3. left-join sheet rows on the exact sample ID and drop repeated joined rows;
4. per sample, join each column's distinct non-null values (sorted, ``,``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqledger.functions import keys
from seqledger.operators.eav import pivot
from seqledger.session import shared_dir

ENTITY = ["FILE_ID", "ROW_ID"]


def _default_column(attr: str) -> str:
    return attr.upper().replace(" ", "_")


@dataclass(frozen=True)
class ReportSpec:
    """Columns of a report: (column, attribute) pairs per side, output order, and the
    columns that keep one value per distinct joined row instead of distinct values."""

    analysis: tuple[tuple[str, str], ...]
    sheet: tuple[tuple[str, str], ...]
    order: tuple[str, ...]
    keep_repeats: frozenset[str] = field(default_factory=frozenset)


# Report columns whose attribute name differs from the upper-cased column name.
SURVEILLANCE_ANALYSIS = (
    ("SAMPLE_ID", "SAMPLE_ID"),
    ("FASTA_PATH", "FASTA_PATH"),
    ("LINEAGE", "Lineage"),
    ("SCORPIO_CALL", "Scorpio call"),
    ("PANGOLIN_VERSION", "pangolin version"),
    ("CLADE", "clade"),
    ("CGS_NUMBER", "CGS_Number"),
    ("AA_SUBSTITUTIONS", "aaSubstitutions"),
    ("COVERAGE", "COVERAGE"),
    ("AVERAGE_DEPTH", "AVG DEPTH"),
    ("MUTATIONS", "MUTATIONS"),
    ("MUT_SYN", "MUT SYN"),
    ("MUT_NSYN", "MUT NSYN"),
    ("SUBCLONAL", "SUB CLONAL"),
    ("INDELS", "INDELS"),
    ("RUN_INPUT", "INPUT"),
    ("RAW_READS", "RAW READS"),
)
SURVEILLANCE_SHEET = (
    ("SAMPLE_ID", "SAMPLE_ID"),
    ("TIMESTAMP", "TIMESTAMP"),
    ("NOTES", "Notes/Next steps"),
    ("REASON_FOR_SEQUENCING", "Reason For Sequencing"),
    ("DATE_ARRIVED", "Date Arrived"),
    ("SEQUENCING_DATE", "Sequencing Date"),
    ("CT_VALUE", "CT value"),
    ("METHOD", "Method"),
    ("SAMPLE_TYPE", "Type"),
    ("ANALYSIS_DATE", "Analysis Date"),
    ("LAB_PERSONNEL", "Lab Personnel"),
    ("MACHINE", "Sequencer"),
    ("DMIS_FACILITY_NAME", "DMIS_FACILITY_NAME"),
    ("DMIS_ID", "DMIS_ID"),
    ("SAMPLE_COLLECTION_DATE", "Date collected"),
    ("MILITARY_INSTALLATION", "INSTALLATION_NAME"),
    ("STATE_CODE_IF_CONUS", "STATE_CODE"),
    ("AGE", "Age"),
    ("SEX", "Sex"),
    ("SYMPTOM_STATUS", "Symptomatic"),
    ("VACCINE_TYPE", "Vaccine"),
    ("FIRST_VACCINATION_DATE", "VAX date 1"),
    ("SECOND_VACCINATION_DATE", "VAX date 2"),
)
SURVEILLANCE_ORDER = (
    "SAMPLE_ID", "NOTES", "REASON_FOR_SEQUENCING", "FASTA_PATH", "DATE_ARRIVED", "SEQUENCING_DATE",
    "CGS_NUMBER", "CT_VALUE", "SAMPLE_TYPE", "COVERAGE", "AVERAGE_DEPTH", "MUTATIONS", "MUT_SYN",
    "MUT_NSYN", "SUBCLONAL", "INDELS", "RAW_READS", "RUN_INPUT", "LINEAGE", "SCORPIO_CALL",
    "PANGOLIN_VERSION", "CLADE", "AA_SUBSTITUTIONS", "SAMPLE_ID2", "ANALYSIS_DATE", "LAB_PERSONNEL",
    "MACHINE", "SAMPLE_COLLECTION_DATE", "DMIS_ID", "METHOD", "DMIS_FACILITY_NAME",
    "MILITARY_INSTALLATION", "STATE_CODE_IF_CONUS", "AGE", "SEX", "SYMPTOM_STATUS", "VACCINE_TYPE",
    "FIRST_VACCINATION_DATE", "SECOND_VACCINATION_DATE", "TIMESTAMP",
)
SURVEILLANCE = ReportSpec(
    analysis=SURVEILLANCE_ANALYSIS,
    sheet=SURVEILLANCE_SHEET,
    order=SURVEILLANCE_ORDER,
    keep_repeats=frozenset({"SEX"}),
)

STUDY_ANALYSIS = tuple(c for c in SURVEILLANCE_ANALYSIS if c[0] != "FASTA_PATH")
STUDY_SHEET = tuple(
    (_default_column(a), a) for a in ("SAMPLE_ID", "REPLICATE_NUMBER", "RX_STATUS", "GROUP", "ANIMAL_ID", "TIMESTAMP")
)
STUDY_ORDER = (
    "SAMPLE_ID", "CGS_NUMBER", "COVERAGE", "AVERAGE_DEPTH", "MUTATIONS", "MUT_SYN", "MUT_NSYN",
    "SUBCLONAL", "INDELS", "RAW_READS", "RUN_INPUT", "LINEAGE", "SCORPIO_CALL", "PANGOLIN_VERSION",
    "CLADE", "AA_SUBSTITUTIONS", "SAMPLE_ID2", "REPLICATE_NUMBER", "RX_STATUS", "GROUP", "ANIMAL_ID",
    "TIMESTAMP",
)
STUDY = ReportSpec(analysis=STUDY_ANALYSIS, sheet=STUDY_SHEET, order=STUDY_ORDER)


def _entities_of_run(analysis_cells: DataFrame, run: str) -> DataFrame:
    """Cells of the entities whose ``CGS_Number`` cell names the run; cuts the pivot to
    one run's samples before any shuffle of the full store."""
    ents = analysis_cells.where((F.col("ATTR_ID") == "CGS_Number") & (F.col("ATTR_VAL") == run)).select(*ENTITY)
    return analysis_cells.join(ents.distinct(), ENTITY, "left_semi")


def joined_rows(
    analysis_cells: DataFrame, sheet_cells: DataFrame, spec: ReportSpec, run: str | None
) -> DataFrame:
    """Distinct joined (analysis, sheet) rows; ``run`` = None keeps every run and
    adds a leading ``run`` column."""
    cells = analysis_cells if run is None else _entities_of_run(analysis_cells, run)
    a = pivot(cells, ENTITY, spec.analysis).drop(*ENTITY)
    if run is None:
        a = a.where(F.col("CGS_NUMBER").isNotNull()).withColumn("run", F.col("CGS_NUMBER"))
    else:
        a = a.where(F.col("CGS_NUMBER") == run)
    # The pivoted analyses feed both the sheet pruning and the join: materialise once.
    shared_dir(a.sparkSession)
    a = a.checkpoint()
    # Only sheet entities whose sample ID occurs among the reported analyses can join;
    # cut the sheet cells to those entities before pivoting.
    wanted_ids = a.select("SAMPLE_ID").distinct()
    sheet_entities = sheet_cells.where(F.col("ATTR_ID") == "SAMPLE_ID").join(
        wanted_ids.withColumnRenamed("SAMPLE_ID", "ATTR_VAL"), "ATTR_VAL", "left_semi"
    ).select(*ENTITY).distinct()
    relevant = sheet_cells.join(sheet_entities, ENTITY, "left_semi")
    b = pivot(relevant, ENTITY, spec.sheet).drop(*ENTITY).where(F.col("SAMPLE_ID").isNotNull())
    return a.join(b, "SAMPLE_ID", "left").distinct()


def collapse(rows: DataFrame, spec: ReportSpec, by: list[str]) -> DataFrame:
    """One row per ``by`` key: each column's distinct non-null values, sorted by code
    point and joined with ``,``; repeat-keeping columns join one value per row."""
    columns = [name for name in spec.order if name not in ("SAMPLE_ID", "SAMPLE_ID2")]
    aggs = []
    for name in columns:
        values = F.collect_list(name) if name in spec.keep_repeats else F.collect_set(name)
        aggs.append(keys.sorted_join(values).alias(name))
    out = rows.groupBy(*by).agg(*aggs).withColumn("SAMPLE_ID2", F.col("SAMPLE_ID"))
    lead = [c for c in by if c != "SAMPLE_ID"]
    return out.select(*lead, *spec.order)


def build_report(
    analysis_cells: DataFrame, sheet_cells: DataFrame, spec: ReportSpec, run: str | None = None
) -> DataFrame:
    """The report for one run, or for every run (leading ``run`` column) when
    ``run`` is None."""
    rows = joined_rows(analysis_cells, sheet_cells, spec, run)
    by = ["SAMPLE_ID"] if run is not None else ["run", "SAMPLE_ID"]
    return collapse(rows, spec, by)
