"""Read and write a table in different file formats and compression codecs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierlake.sources.delimited import PLAIN_CSV


@dataclass(frozen=True)
class StorageFormat:
    """A built-in Spark file format (``json`` means JSON Lines) and a compression codec."""

    file_format: str
    codec: str

    def path(self, base_dir: str) -> str:
        """Return the path for this format and codec under ``base_dir``."""
        return f"{base_dir}/{self.file_format}_{self.codec}"

    def write(self, df: DataFrame, base_dir: str) -> None:
        """Write the DataFrame in this format, overwriting any existing copy."""
        writer = df.write.mode("overwrite").format(self.file_format)
        writer.options(compression=self.codec, **self._options()).save(
            self.path(base_dir)
        )

    def read(
        self, spark: SparkSession, base_dir: str, schema: str | StructType
    ) -> DataFrame:
        """Read the copy stored in this format with an explicit schema."""
        reader = spark.read.format(self.file_format).schema(schema)
        return reader.options(**self._options()).load(self.path(base_dir))

    def _options(self) -> dict[str, str | bool]:
        return PLAIN_CSV.options() if self.file_format == "csv" else {}
