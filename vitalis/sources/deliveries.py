"""Export files that are delivered again in corrected versions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalis.sources.csv_export import parse_lines, quarantined_lines, typed_rows
from vitalis.sources.warehouse import CommittedAppends

#: Status of the row that stands for a delivered file, whatever lines it has.
FILE = "file"


class DeliveredReadings:
    """Readings and malformed lines of export files, as each file's latest version
    has them.

    A delivery is one committed append; readers take each file from its latest
    delivery, so an updated file replaces all that earlier versions brought, in
    one step and without rewriting other files. A delivery that stopped halfway
    isn't seen, and one that is repeated under its number changes nothing."""

    def __init__(self, table: CommittedAppends):
        self.table = table

    def deliver(self, lines: DataFrame, number: int) -> None:
        """Store the files in `lines` (file_name, line_no, line). Of two deliveries
        of a file, that with the higher `number` is the later version."""
        parsed = parse_lines(lines)
        # A file may have no line left: it still replaces its earlier version.
        files = lines.select("file_name").distinct().withColumn("status", F.lit(FILE))
        attempt = F.struct(F.lit(number).cast("long").alias("number"), F.lit(uuid.uuid4().hex).alias("attempt"))
        self.table.append(parsed.unionByName(files, allowMissingColumns=True).withColumn("delivery", attempt))

    def _latest(self) -> DataFrame:
        stored = self.table.read()
        latest = stored.where(F.col("status") == FILE).groupBy("file_name").agg(F.max("delivery").alias("delivery"))
        return stored.where(F.col("status") != FILE).join(latest, ["file_name", "delivery"], "left_semi")

    def readings(self) -> DataFrame:
        return typed_rows(self._latest())

    def quarantined(self) -> DataFrame:
        return quarantined_lines(self._latest())
