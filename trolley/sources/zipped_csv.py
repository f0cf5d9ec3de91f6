"""Reading tables shipped as zipped CSV files (``<name>.csv`` inside ``<name>.csv.zip``).

A ZIP member cannot be split, and reading a large archive through a single
binary column would pull it whole into memory. Instead the archives are
listed (file names only; the ``binaryFile`` source skips file content when
it is not selected), each archive goes to its own task, and that task
streams the named member out to a staging folder on shared storage. Spark
then reads the staged CSV with its normal splittable reader: header row,
doubled quotes inside fields, and a blank or ``NA`` field read as NULL.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

MISSING_MARKERS = ("", "NA")
_STAGED = "archive string, member string, staged string, n_bytes bigint"


def _extractor(staging_dir: str):
    """The per-task extraction function. It refers to nothing in this package,
    so executors need only the standard library, pandas and pyarrow."""
    def extract(batches):
        import hashlib
        import posixpath
        import shutil
        import zipfile

        import pandas as pd
        from pyarrow import fs as pafs

        for batch in batches:
            rows = []
            for archive in batch["path"]:
                base = posixpath.basename(archive)
                member = base[:-4] if base.endswith(".zip") else base
                src_fs, src = pafs.FileSystem.from_uri(archive)
                # archives of several folders may hold parts of one table
                own = hashlib.sha1(archive.encode()).hexdigest()[:12]
                target = f"{staging_dir.rstrip('/')}/{member[:-4]}/{own}-{member}"
                dst_fs, dst = pafs.FileSystem.from_uri(target)
                dst_fs.create_dir(posixpath.dirname(dst), recursive=True)
                with src_fs.open_input_file(src) as raw, zipfile.ZipFile(raw) as zf:
                    with zf.open(member) as inner, dst_fs.open_output_stream(dst) as out:
                        shutil.copyfileobj(inner, out, 1 << 20)
                    size = zf.getinfo(member).file_size
                rows.append((archive, member, target, size))
            yield pd.DataFrame(rows, columns=["archive", "member", "staged", "n_bytes"])
    return extract


def stage_members(spark: SparkSession, archives: str | list[str], staging_dir: str) -> DataFrame:
    """Extract the ``<name>.csv`` member of each archive to a file of its own in ``staging_dir/<name>/``.

    Returns one row per archive with the staged path and member size.
    """
    paths = [archives] if isinstance(archives, str) else list(archives)
    listing = spark.read.format("binaryFile").load(paths).select("path")
    n = max(1, listing.count())
    return listing.repartition(n, "path").mapInPandas(_extractor(staging_dir), _STAGED)


def read_staged_csv(spark: SparkSession, path: str, schema: StructType,
                    markers: tuple[str, ...] = MISSING_MARKERS) -> DataFrame:
    """Read staged CSV as text, turn missing markers into NULL and cast to ``schema``.

    As with R's reader, ``NA`` is missing in every column and a blank field
    is missing in non-text columns; a blank text field stays an empty string.
    """
    as_text = StructType([StructField(f.name, StringType()) for f in schema.fields])
    text = (spark.read.schema(as_text).option("header", "true").option("quote", '"')
            .option("escape", '"').option("multiLine", "true").option("nullValue", "\u0000")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))
    cols = []
    for field in schema.fields:
        raw = F.col(field.name)
        field_markers = [m for m in markers if m or not isinstance(field.dataType, StringType)]
        missing = raw.isNull() | raw.isin(*field_markers)
        cols.append(F.when(missing, F.lit(None)).otherwise(raw).cast(field.dataType).alias(field.name))
    return text.select(*cols)


def read_zipped_table(spark: SparkSession, archive: str, schema: StructType,
                      staging_dir: str) -> DataFrame:
    """Read one table with the declared ``schema`` from its zipped CSV archive.

    A large table may come as many archives of the same name in folders of their
    own; ``archive`` is then a pattern for all of them, such as
    ``.../*/products.csv.zip``.
    """
    staged = stage_members(spark, archive, staging_dir).collect()
    if not staged:
        raise FileNotFoundError(archive)
    folder = posixpath.dirname(staged[0]["staged"])
    return read_staged_csv(spark, folder, schema)
