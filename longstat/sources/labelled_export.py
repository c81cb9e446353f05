"""The API load as labelled CSV files, in the layout of the manual export.

Each file holds rows of one dataflow of one table, under a header; a large dataflow
has several files, so that no task writes it alone.  A release of files lies in a folder named by a
fingerprint of its rows: publishing the same rows again finds it there and
leaves it as it is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longstat.functions.joins import is_small
from longstat.operators.silver import resolve_label
from longstat.sources.extract import CSV_OPTIONS
from longstat.sources.landed_csv import LABELLED_COLUMNS, LABELLED_NARROW
from longstat.sources.published import content_fingerprint

# Per codelist: the code column and the column that takes its label
LABELS = {
    "FREQ": ("freq", "time_frequency"),
    "WST_OPER": ("wst_oper", "waste_management_operations"),
    "WASTE": ("waste", "waste_label"),
    "UNIT": ("unit", "unit_of_measure"),
    "GEO": ("geo", "geo_label"),
    "OBS_FLAG": ("OBS_FLAG", "obs_flag_label"),
    "CONF_STATUS": ("CONF_STATUS", "conf_status_label"),
}
FILE_LAYOUTS = {"obs_totals": LABELLED_NARROW, "obs_detail": LABELLED_COLUMNS}


def labelled_rows(observations: DataFrame, code_reference: DataFrame) -> DataFrame:
    """Observations in the export's columns, after ``table_name``; never more rows than observations.

    Of a code with several labels, the first in byte order counts.
    """
    one_label = code_reference.groupBy("codelist_id", "code").agg(F.min("label").alias("label"))
    small = is_small(one_label)
    rows = observations
    for codelist, (code, label) in LABELS.items():
        rows = resolve_label(rows, one_label, codelist, code, label, small)
    unknown = F.lit(None).cast("string")
    return rows.withColumns({
        "STRUCTURE": F.lit("dataflow"), "STRUCTURE_ID": F.col("DATAFLOW"), "STRUCTURE_NAME": unknown,
        "time_label": F.col("TIME_PERIOD"), "observation_value_label": unknown}).select("table_name", *LABELLED_COLUMNS)


def write_labelled_files(rows: DataFrame, folder: str) -> str:
    """Write ``labelled_rows`` (stored, since they are read repeatedly) as CSV files; returns the release's folder.

    The files lie in ``<folder>/<fingerprint>/table_name=.../dataflow=...``.  They are
    written beside it and put in place as a whole, so readers never see a part.
    """
    context = rows.sparkSession.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path
    release = f"{folder.rstrip('/')}/{content_fingerprint(rows)}"
    files = path(release).getFileSystem(context._jsc.hadoopConfiguration())
    if files.exists(path(release)):
        return release
    draft = f"{folder.rstrip('/')}/_draft-{uuid.uuid4().hex[:12]}"
    for table, columns in FILE_LAYOUTS.items():
        (rows.filter(F.col("table_name") == table).select(*columns, F.col("STRUCTURE_ID").alias("dataflow"))
             .repartitionByRange("dataflow", "geo", "TIME_PERIOD", "wst_oper", "unit")
             .write.partitionBy("dataflow").options(**{**CSV_OPTIONS, "header": "true"}).csv(f"{draft}/table_name={table}"))
    if not files.rename(path(draft), path(release)):
        raise OSError(f"{draft} cannot be put in place as {release}")
    return release
