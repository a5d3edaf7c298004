"""File formats with read and write options for lossless round trips."""

import secrets
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its options."""

    source: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)

    def reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format(self.source).options(**self.read_options)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that uses its own job attempt directory.

        By default, all writes to a path share that directory, so a write would commit files left by a killed run.
        """
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        return df.write.format(self.source).options(
            **self.write_options, **attempt_options
        )


PARQUET = FileFormat("parquet")
TEXT_LINES = FileFormat("text")

# The fully qualified class name works without the external package that registers the "avro" short name.
# Blocks are compressed independently, so the sync interval is large enough to span several reports per vehicle.
AVRO = FileFormat(
    "org.apache.spark.sql.avro.AvroFileFormat",
    write_options={
        "compression": "zstandard",
        "avro.mapred.sync.interval": str(1 << 20),
    },
)

_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

# Nulls are written as empty fields and empty strings as "". By default, both are read back as null;
# a nullValue sentinel that no identifier can match keeps them distinct. Identifiers may also contain line breaks.
CSV = FileFormat(
    "csv",
    read_options={
        **_CSV_DIALECT,
        "nullValue": "\0null\0",
        "multiLine": "true",
        "enforceSchema": "false",
    },
    write_options={
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)
