"""Ways to run this package's Python code on executors that don't have it installed: small
functions are pickled by value, and modules that keep state are sent as an archive."""

from __future__ import annotations

import pathlib
import sys
import tempfile
import zipfile

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


#: Rows in an Arrow batch of texts, unless the session sets its own number. Spark's default of
#: 10,000 can put gigabytes of long documents into one batch.
BATCH_ROWS = "1000"


#: Bytes in an Arrow batch of compressed texts, which take many times as much once unpacked;
#: Spark's default is 64 MB.
BATCH_BYTES = str(4 << 20)


def keep_batches_small(spark: SparkSession, compressed: bool = False) -> None:
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(setting) == "10000":
        spark.conf.set(setting, BATCH_ROWS)
    setting, default = "spark.sql.execution.arrow.maxBytesPerBatch", f"{64 << 20}b"
    if compressed and spark.conf.get(setting, default) == default:
        spark.conf.set(setting, BATCH_BYTES)


_sent: dict[str, tempfile.TemporaryDirectory] = {}


def send_package(spark: SparkSession) -> None:
    """Send this package's source to the executors, once per application, so that their
    Python workers can import it and keep state in its modules from task to task. Nothing to
    do if the package was itself submitted as an archive."""
    context, package = spark.sparkContext, pathlib.Path(__file__).parent
    if context.applicationId in _sent or not package.is_dir():
        return
    folder = tempfile.TemporaryDirectory(prefix="cotrade-")
    archive = f"{folder.name}/cotrade-source.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent))
    context.addPyFile(archive)
    _sent[context.applicationId] = folder
