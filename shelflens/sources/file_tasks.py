"""List, read and write files by exact name on executors, on any file system that Spark supports.

Spark's built-in file sources hold all paths on the driver, skip empty files and names starting with "_" or ".",
generate their own output names, and cannot split zstd files. Python workers cannot access Hadoop file systems. File
I/O is therefore implemented as Dataset functions in ``FileTasks.java``, and everything else uses the DataFrame API.
The functions are compiled on first use by Janino, which ships with Spark, so there is nothing to install.
"""

from __future__ import annotations

import io
import threading
import zipfile
from functools import reduce
from importlib.resources import files
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, raise_error, when
from pyspark.sql.types import BinaryType, StructType

from shelflens.sizing import get_shuffle_partitions, create_local_df
from shelflens.sources.files import get_hadoop_conf, qualify_path
from shelflens.workspace import materialize

# Maximum subdirectories a task traverses per input directory before deferring the rest to the next step.
SUBFOLDERS_PER_STEP = 512

_compile_lock = threading.Lock()
_class_loaders: WeakKeyDictionary[SparkSession, JavaObject] = WeakKeyDictionary()


def list_files(
    spark: SparkSession, base_dir: str, subfolders_per_step: int = SUBFOLDERS_PER_STEP
) -> DataFrame:
    """List the relative ``path`` and ``size`` of every file under ``base_dir``, including hidden and empty files.

    The listing is eager and parallel: directories that one step finds but does not traverse are repartitioned for
    the next step.
    """
    pending_dirs = create_local_df(spark, [("",)], "path STRING")
    listings = []
    while True:
        entries = apply_to_files(
            pending_dirs,
            base_dir,
            "Listing",
            "path STRING, size LONG",
            subfolders_per_step,
        )
        listings.append(materialize(entries))
        pending_dirs = listings[-1].filter("size IS NULL").select("path")
        if pending_dirs.isEmpty():
            return reduce(DataFrame.union, listings).filter("size IS NOT NULL")
        pending_dirs = pending_dirs.repartition(get_shuffle_partitions(spark), "path")


def with_file_contents(df: DataFrame, base_dir: str, path_col: str) -> DataFrame:
    """Add a binary ``content`` column read from the file named in ``path_col``. No other files are opened."""
    partitioned = df.repartition(
        get_shuffle_partitions(df.sparkSession), path_col
    ).select(path_col, F.struct("*"))
    schema = StructType().add("row", df.schema).add("content", BinaryType())
    return apply_to_files(partitioned, base_dir, "Reading", schema).select(
        "row.*", "content"
    )


def write_files(chunks: DataFrame, base_dir: str) -> int:
    """Write (path, content) rows as files and return the file count. Other files are not modified.

    Chunks of the same file must be consecutive rows in one partition. Paths must stay inside ``base_dir``.
    """
    spark, (path, content) = chunks.sparkSession, map(col, chunks.columns)
    path_error = raise_error(concat(path, lit(f" points outside {base_dir}")))
    validated = chunks.select(
        when(path.rlike(r"(^|/)\.\.(/|$)"), path_error).otherwise(path),
        content.cast("binary"),
    )
    counts = validated._jdf.mapPartitions(
        _function(spark, base_dir, "Writing"),
        _create_row_encoder(spark, "n_files LONG"),
    )
    return sum(row.n_files for row in DataFrame(counts, spark).collect())


def apply_to_files(
    df: DataFrame,
    base_dir: str,
    function_name: str,
    schema: StructType | str,
    *settings: int,
) -> DataFrame:
    """Flat-map a ``FileTasks.java`` function over ``df`` in the JVM, without Python workers."""
    spark = df.sparkSession
    return DataFrame(
        df._jdf.flatMap(
            _function(spark, base_dir, function_name, *settings),
            _create_row_encoder(spark, schema),
        ),
        spark,
    )


def _create_row_encoder(spark: SparkSession, schema: StructType | str) -> JavaObject:
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark._jvm.org.apache.spark.sql.Encoders.row(
        spark._jsparkSession.parseDataType(struct.json())
    )


def _function(
    spark: SparkSession, base_dir: str, name: str, *settings: int
) -> JavaObject:
    sc = spark.sparkContext
    args = sc._gateway.new_array(spark._jvm.Object, len(settings))
    for index, value in enumerate(settings):
        args[index] = value
    function = (
        _get_class_loader(spark)
        .loadClass(f"shelflens.FileTasks${name}")
        .getConstructors()[0]
        .newInstance(args)
    )
    hadoop_conf = spark._jvm.org.apache.spark.util.SerializableConfiguration(
        get_hadoop_conf(spark)
    )
    function.setFolder(qualify_path(spark, base_dir), sc._jsc.broadcast(hadoop_conf))
    return function


def _get_class_loader(spark: SparkSession) -> JavaObject:
    """Return the ``FileTasks`` class loader, compiling once per session for all current and future executors."""
    with _compile_lock:
        if spark not in _class_loaders:
            compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
            jar_buffer = io.BytesIO()
            compiler.setParentClassLoader(
                spark._jsparkSession.getClass().getClassLoader()
            )
            compiler.cook(
                files(__package__).joinpath("FileTasks.java").read_text("utf-8")
            )
            with zipfile.ZipFile(jar_buffer, "w") as jar:
                for name, bytecode in sorted(compiler.getBytecodes().items()):
                    jar.writestr(
                        zipfile.ZipInfo(f"{name.replace('.', '/')}.class"), bytecode
                    )
            spark._jsparkSession.addArtifact(
                jar_buffer.getvalue(), "shelflens-file-tasks.jar"
            )
            _class_loaders[spark] = compiler.getClassLoader()
        return _class_loaders[spark]
