"""Landing CSV files: write them from records, parse stored file texts, register
the raw external table.

Parsing works on whole files held as text (``arquivo``, ``conteudo``).  Each
file is split into lines; a line starts a new record when the number of
double quotes before it in the file is even (it is not inside a quoted field).
The running quote count is a window over one file's lines, so the work is
spread by file and no file is ever split across tasks in a way that breaks a
quoted line break.  Fields are read with ``from_csv`` (RFC 4180 quoting with
doubled quotes), all as text, and typed afterwards so that malformed numbers
can be told apart from empty fields.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frota import session
from frota.schemas import DOUBLE_KEYS, LONG_KEYS, RAW_COLUMNS, RAW_SCHEMA

REASON_EXTRA = "extra_fields"
REASON_BAD_NUMBER = "bad_number"
REASON_SHORT = "short_row"

DECIMAL_FIELD = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER_FIELD = r"^[+-]?[0-9]+$"

CSV_READ_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"'}
CSV_WRITE_OPTIONS = {"header": "true", "escape": '"', "quote": '"',
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                     "encoding": "UTF-8", "lineSep": "\n"}

_ALL_TEXT_SCHEMA = ", ".join(f"`{c}` string" for c in RAW_COLUMNS)


def _quotes(col: Column) -> Column:
    return F.length(col) - F.length(F.replace(col, F.lit('"'), F.lit("")))


def csv_records(files: DataFrame) -> DataFrame:
    """One row per CSV record of every file: ``arquivo``, ``registro`` (1 is the
    header), ``texto`` (the record's raw text without its ending newline)."""
    lines = files.select(
        "arquivo",
        F.posexplode(F.split(F.col("conteudo"), "\n", -1)).alias("pos", "texto"),
        F.size(F.split(F.col("conteudo"), "\n", -1)).alias("n_lines"),
    )
    # The empty piece after a final newline is not a record.
    lines = lines.filter(~((F.col("pos") == F.col("n_lines") - 1) & (F.col("texto") == "")))
    per_file = Window.partitionBy("arquivo").orderBy("pos")
    running = Window.partitionBy("arquivo").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    marked = lines.withColumn("before", F.coalesce(F.sum(_quotes(F.col("texto"))).over(running), F.lit(0)))
    marked = marked.withColumn("starts", ((F.col("before") % 2) == 0).cast("int"))
    marked = marked.withColumn("registro", F.sum("starts").over(per_file))
    grouped = marked.groupBy("arquivo", "registro").agg(
        F.array_sort(F.collect_list(F.struct("pos", "texto"))).alias("partes"))
    return grouped.select(
        "arquivo", F.col("registro").cast("long").alias("registro"),
        F.array_join(F.transform("partes", lambda p: p["texto"]), "\n").alias("texto"),
    )


def _field_count(texto: Column) -> Column:
    unquoted = F.regexp_replace(texto, '"[^"]*"', "")
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1


def parsed_records(files: DataFrame) -> DataFrame:
    """Data records (headers skipped) with their fields as text, field count and
    the first problem found (``motivo``; NULL for a complete, well-typed record)."""
    recs = csv_records(files).filter(F.col("registro") > 1)
    fields = F.from_csv(F.col("texto"), _ALL_TEXT_SCHEMA, {"escape": '"', "quote": '"', "mode": "PERMISSIVE"})
    recs = recs.select(
        "arquivo", (F.col("registro") - 1).alias("linha"), "texto",
        _field_count(F.col("texto")).alias("campos"), fields.alias("f"),
    )
    bad = None
    for c in DOUBLE_KEYS + LONG_KEYS:
        pattern = DECIMAL_FIELD if c in DOUBLE_KEYS else INTEGER_FIELD
        target = "double" if c in DOUBLE_KEYS else "bigint"
        v = F.col("f")[c]
        wrong = v.isNotNull() & (~v.rlike(pattern) | v.try_cast(target).isNull())
        bad = wrong if bad is None else bad | wrong
    reason = (F.when(F.col("campos") > len(RAW_COLUMNS), F.lit(REASON_EXTRA))
              .when(bad, F.lit(REASON_BAD_NUMBER))
              .when(F.col("campos") < len(RAW_COLUMNS), F.lit(REASON_SHORT)))
    return recs.withColumn("motivo", reason)


def csv_scan(files: DataFrame, short_rows: bool = True) -> DataFrame:
    """Typed records of landing files; short rows kept with missing fields NULL
    (or left out), records with extra fields or malformed numbers left out."""
    kept = F.col("motivo").isNull()
    recs = parsed_records(files).filter(kept | (F.col("motivo") == REASON_SHORT) if short_rows else kept)
    out = []
    for c in RAW_COLUMNS:
        v = F.col("f")[c]
        if c in DOUBLE_KEYS:
            v = v.cast("double")
        elif c in LONG_KEYS:
            v = v.cast("bigint")
        out.append(v.alias("linha_onibus" if c == "linha" else c))
    return recs.select("arquivo", "linha", *out)


def csv_quarantine(files: DataFrame) -> DataFrame:
    """Records that are not complete, well-typed 16-field records, with the reason
    and their raw text.  Short rows appear here and also stay in ``csv_scan``."""
    return parsed_records(files).filter(F.col("motivo").isNotNull()).select(
        "arquivo", "linha", "motivo", "texto")


def strict_load(files: DataFrame, raw_path: str) -> DataFrame:
    """Appends the records of flawless landing files to the raw pings in ``raw_path``; other files are refused whole.

    Returns per file its records, those that are malformed or short, whether
    it was accepted and how many records it added.  A file without records is accepted.
    """
    flaws = parsed_records(files).groupBy("arquivo").agg(F.count(F.lit(1)).alias("n"), F.count("motivo").alias("ruins"))
    counts = files.select("arquivo").distinct().join(flaws, "arquivo", "left").select(
        "arquivo", F.coalesce("n", F.lit(0)).cast("long").alias("registros"),
        F.coalesce("ruins", F.lit(0)).cast("long").alias("defeituosos"))
    report = counts.withColumn("aceito", F.col("defeituosos") == 0).withColumn(
        "carregados", F.when(F.col("aceito"), F.col("registros")).otherwise(F.lit(0)).cast("long"))
    accepted = csv_scan(files).join(report.where("aceito").select("arquivo"), "arquivo", "left_semi")
    accepted.withColumnRenamed("linha_onibus", "__linha").drop("linha").withColumnRenamed("__linha", "linha").select(
        *RAW_COLUMNS, "arquivo").write.mode("append").parquet(raw_path)
    return report


# --------------------------------------------------------------------------- writing


def landing_name(prefix: str, stamp: str | None, load: int) -> str:
    """Name of one landing batch, ``<prefix>_YYYYmmdd_HHMMSS_<load>``, from a
    ``yyyy-MM-dd HH:mm:ss`` stamp and a number that tells loads of one second apart."""
    compact = (stamp or "0000-00-00 00:00:00").replace("-", "").replace(":", "").replace(" ", "_")
    return f"{prefix}_{compact}_{load}"


def write_landing(records: DataFrame, landing_dir: str, prefix: str = "gps",
                  stamp: str | None = None, load: int | None = None) -> str | None:
    """Write records as header CSV files ``<batch>/<batch>-<part>.csv``; return the
    folder of the batch, or None when the load is empty (nothing is written then).

    The batch is named by ``stamp`` (``yyyy-MM-dd HH:mm:ss``), by default the
    latest capture time of the records, and by ``load``, by default a digest
    of the records.  A load is there as a whole or not at all: its files are
    written to a hidden folder, which is renamed when all are complete.  So
    landing the same load again adds nothing, in whatever number of files it
    comes, and one that stopped halfway can be landed again.  Whitespace is
    kept as is and quotes are doubled.
    """
    if records.isEmpty():
        return None
    spark = records.sparkSession
    records = records.select(*RAW_COLUMNS)
    if stamp is None or load is None:
        digest = F.sum(F.pmod(F.xxhash64(*RAW_COLUMNS), F.lit(1_000_003)))
        latest, number = records.agg(F.max("timestamp_captura"), digest).first()
        stamp, load = stamp or latest, number if load is None else load
    batch = landing_name(prefix, stamp, load)
    root = landing_dir.rstrip("/")
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    target = path_of(f"{root}/{batch}")
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(target):
        folder = f"{root}/_writing-{batch}-{uuid.uuid4().hex}"
        records.write.options(**CSV_WRITE_OPTIONS).csv(folder)
        for number, part in enumerate(session.matching_paths(spark, f"{folder}/part-*.csv")):
            files.rename(path_of(part), path_of(f"{folder}/{batch}-{number:05d}.csv"))
        if not files.rename(path_of(folder), target) and not files.exists(target):
            raise OSError(f"could not rename {folder} to {target}")
    return f"{root}/{batch}"


def accumulate_snapshots(current: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Append a snapshot of pings to earlier ones, keeping every duplicate.

    Columns are matched by name; a column missing on either side is NULL
    there, so snapshots whose feed added or dropped a key still stack.
    """
    if earlier is None:
        return current
    return earlier.unionByName(current, allowMissingColumns=True)


def read_landing(spark: SparkSession, path: str, recursive: bool = True,
                 file_glob: str | None = None) -> DataFrame:
    """Raw pings from landing CSV files with the fixed schema, headers skipped,
    quoted line breaks allowed, short rows padded with NULL.  An empty field is
    NULL, a quoted empty field is empty text."""
    reader = spark.read.schema(RAW_SCHEMA).options(**CSV_READ_OPTIONS).option("nullValue", "\u0000")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.csv(path)


def register_raw_table(spark: SparkSession, root: str, file_glob: str = "gps_*.csv",
                       namespace: str = "bronze", table: str = "raw_pings") -> DataFrame:
    """Expose landing files below ``root`` as an external CSV table with the
    fixed 16-column schema, creating the namespace and table if absent, and
    report the table's row count.  Files stay where they are."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {namespace}.{table} ({columns}) USING csv "
        f"OPTIONS (header 'true', multiLine 'true', escape '\"', quote '\"', "
        f"recursiveFileLookup 'true', pathGlobFilter '{file_glob}') "
        f"LOCATION '{root}'"
    )
    rows = spark.table(f"{namespace}.{table}").count()
    uri = f"{root.rstrip('/')}/**/{file_glob}"
    return spark.createDataFrame(
        [(f"{namespace}.{table}", "EXTERNAL", uri, rows)],
        "tabela string, tipo string, uri string, registros bigint",
    )
