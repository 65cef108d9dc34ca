"""Upserts into a catalog table backed by plain Parquet, with cost proportional to the changes."""

import json
import math
import uuid
from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    from_json,
    greatest,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StructType, TimestampNTZType

from tierlake.functions.numeric import sum_or_zero
from tierlake.functions.times import epoch_seconds
from tierlake.operators.sequences import assign_slice_ids
from tierlake.sources.files import (
    qualify_path,
    list_names,
    resolve_hadoop_path,
    read_text,
    write_text,
)

Combine = Callable[[Column, Column], Column]

# Number of similarly sized runs that triggers compaction.
_RUNS_PER_TIER = 4


def combine_by_column(**merge_fns: Combine) -> Combine:
    """Build a ``combine`` function from one merge function per value column, in schema order."""

    def combine(incoming: Column, stored: Column) -> Column:
        merged = (
            fn(incoming[name], stored[name]).alias(name)
            for name, fn in merge_fns.items()
        )
        return when(stored.isNull(), incoming).otherwise(struct(*merged))

    return combine


@dataclass(frozen=True)
class _Commit:
    """A snapshot of the table's metadata after a merge.

    ``runs`` maps each run directory, oldest first, to its files as [name, row count, min key,
    max key]. ``changes`` maps the run directory of each recent merge to its commit number.
    """

    number: int = -1
    runs: dict[str, list[list]] = field(default_factory=dict)
    changes: dict[str, int] = field(default_factory=dict)
    totals: dict[str, float] = field(default_factory=dict)


class KeyedTable:
    """A merge-on-read catalog table with one row per key, maintained by upserts.

    Stored rows are immutable. A merge writes the changed rows as a run of key-sorted files, about
    ``rows_per_file`` rows each, followed by a commit marker. ``spark.table(name)`` returns the
    latest row per key from committed runs, so an interrupted merge is invisible to readers and
    safe to retry. Concurrent writers are not supported.

    A merge skips files using min/max statistics on the first key column, which must be numeric or
    ``timestamp_ntz``. Size-tiered compaction keeps both the run count and write amplification
    logarithmic in the table size. The row count and the sums of the ``summed`` columns are
    maintained incrementally. Readers and ``changes`` can lag by up to ``history`` merges. Runs
    written by this instance are deleted once that retention window no longer needs them;
    ``superseded`` lists the unreferenced runs left by other writers.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        schema: str,
        keys: Sequence[str],
        summed: Sequence[str] = (),
        rows_per_file: int = 2_000_000,
        history: int = 16,
    ) -> None:
        self.spark = spark
        self.name = name
        self.path = qualify_path(spark, path)
        self.keys = list(keys)
        columns = StructType.fromDDL(schema)
        self._value_type = StructType(
            [column for column in columns if column.name not in keys]
        )
        self.values = self._value_type.names
        self._entries = (
            f"{schema}, previous {self._value_type.simpleString()}, commit_no bigint"
        )
        self._position = _key_ordinal(self.keys[0], columns)
        self._summed = list(summed)
        self._rows_per_file = rows_per_file
        self._recent = deque(map(self._load, self._markers()[-history:]), history)
        self._written: set[str] = set()
        self._register()

    def last_commit(self) -> int:
        """Return the latest commit number, or -1 if nothing has been committed."""
        return self._current.number

    def totals(self) -> dict[str, float]:
        """Return the row count (``rows``) and column sums from metadata, without a table scan."""
        return {
            name: self._current.totals.get(name, 0) for name in ("rows", *self._summed)
        }

    def read(self) -> DataFrame:
        """Return the current snapshot, which is unaffected by the next ``history`` merges."""
        return self.spark.table(self.name)

    def changes(self, after: int) -> DataFrame:
        """Return the rows inserted or updated by commits later than ``after``.

        The ``previous`` struct holds the values before an update and is null for an insert.
        """
        retained = self._current.changes
        if len(retained) > self._recent.maxlen and after < min(retained.values()):
            raise ValueError(
                f"{self.name} no longer has all the changes after commit {after}"
            )
        return self._scan(run for run, version in retained.items() if version > after)

    def entries_near(self, df: DataFrame) -> DataFrame:
        """Read log entries from only the files whose key range may contain a key in ``df``."""
        runs = self._current.runs
        key_ranges = {
            f"{run}/{name}": bounds for run in runs for name, _, *bounds in runs[run]
        }
        if not key_ranges:
            return self._scan([])
        # To detect overlap, compare a file's max key with the smallest input key >= its min key.
        boundaries = sorted({min_key for min_key, _ in key_ranges.values()})
        boundaries_col = from_json(lit(json.dumps(boundaries)), "array<double>").alias(
            "_cuts"
        )
        positions = df.select(self._position.alias("_position"), boundaries_col)
        sliced = assign_slice_ids(positions, len(boundaries))
        slice_mins = sorted(
            row[1] for row in sliced.groupBy("_slice").min("_position").collect()
        )
        return self._scan(
            file
            for file, (min_key, max_key) in key_ranges.items()
            if bisect_left(slice_mins, min_key) < bisect_right(slice_mins, max_key)
        )

    def merge(
        self, df: DataFrame, combine: Combine = greatest, commit_no: int | None = None
    ) -> int:
        """Upsert rows with unique, non-null keys and return the input row count.

        ``combine`` takes the incoming and stored values as structs (stored is null for a new key)
        and returns the values to write. The default takes the greater struct, comparing columns
        from left to right, which makes the merge idempotent. For an additive ``combine``, pass an
        increasing ``commit_no`` instead: an already committed number is skipped and returns 0.
        """
        version = self.last_commit() + 1 if commit_no is None else commit_no
        if version <= self.last_commit():
            return 0
        incoming = df.select(
            *self.keys, struct(*self.values).alias("offered")
        ).persist()
        try:
            input_count = incoming.count()
            stored = self._latest(
                self.entries_near(incoming).join(incoming, self.keys, "semi")
            )
            previous = stored.select(*self.keys, struct(*self.values).alias("previous"))
            merged_values = combine(col("offered"), col("previous")).cast(
                self._value_type
            )
            changed = (
                incoming.join(previous, self.keys, "left")
                .withColumn("kept", merged_values)
                .filter("NOT kept <=> previous")
                .select(*self.keys, "kept.*", "previous")
            )
            run, files, deltas = self._write(changed, input_count, version)
        finally:
            incoming.unpersist()
        changes = [*self._current.changes.items(), (run, version)][
            -self._recent.maxlen - 1 :
        ]
        totals = {name: total + deltas[name] for name, total in self.totals().items()}
        runs = self._compacted({**self._current.runs, run: files}, version)
        self._mark(run, _Commit(version, runs, dict(changes), totals))
        self._expose()
        self._remove_own_superseded()
        return input_count

    def superseded(self) -> list[str]:
        """List run directories unused by the last ``history`` commits, such as failed merges."""
        runs = set(list_names(self.spark, f"{self.path}/log")) - self._needed()
        return [f"{self.path}/log/{run}" for run in sorted(runs)]

    @property
    def _current(self) -> _Commit:
        return self._recent[-1] if self._recent else _Commit()

    def _write(
        self, entries: DataFrame, max_rows: int, version: int
    ) -> tuple[str, list, dict]:
        """Write a sorted run and return its directory name, file statistics and totals deltas."""
        run = f"run={version}-{uuid.uuid4().hex}"
        n_files = math.ceil(max_rows / self._rows_per_file)
        partitioned = entries.repartitionByRange(n_files or 1, *self.keys)
        ordered = partitioned.sortWithinPartitions(*self.keys)
        versioned = ordered.withColumn("commit_no", lit(version).cast("bigint"))
        versioned.to(StructType.fromDDL(self._entries)).write.parquet(
            f"{self.path}/log/{run}"
        )
        self._written.add(run)
        sums = {
            name: sum_or_zero(name) - sum_or_zero(f"previous.{name}")
            for name in self._summed
        }
        delta_exprs = {"rows": count_if(col("previous").isNull()), **sums}
        file_stats = (
            self._scan([run])
            .groupBy("_metadata.file_name")
            .agg(
                count("*"),
                F.min(self._position),
                F.max(self._position),
                *delta_exprs.values(),
            )
            .collect()
        )
        deltas = {
            name: sum(row[i] for row in file_stats)
            for i, name in enumerate(delta_exprs, 4)
        }
        return run, [list(row[:4]) for row in file_stats], deltas

    def _compacted(self, runs: dict[str, list], version: int) -> dict[str, list]:
        """Apply size-tiered compaction and return the resulting non-empty runs.

        The newest ``_RUNS_PER_TIER`` or more runs are compacted into one when their combined row
        count is at least ``_RUNS_PER_TIER`` times that of the oldest among them.
        """
        sizes = {
            run: sum(file[1] for file in files) for run, files in runs.items() if files
        }
        names = list(sizes)
        for i, oldest in enumerate(names[: 1 - _RUNS_PER_TIER]):
            row_count = sum(sizes[run] for run in names[i:])
            if row_count >= _RUNS_PER_TIER * sizes[oldest]:
                run, files, _ = self._write(
                    self._latest(self._scan(names[i:])), row_count, version
                )
                return {**{name: runs[name] for name in names[:i]}, run: files}
        return {name: runs[name] for name in names}

    def _latest(self, entries: DataFrame) -> DataFrame:
        return entries.groupBy(*self.keys).agg(*map(expr, self._latest_values()))

    def _latest_values(self) -> list[str]:
        """Build one latest-value SQL expression per column, since a struct would force a sort."""
        return [f"max_by({name}, commit_no) AS {name}" for name in self.values]

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(self._entries)
        return reader.parquet(*(f"{self.path}/log/{path}" for path in paths))

    def _register(self) -> None:
        """Register the table in the catalog, even if only its files survived a restart."""
        self.spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {self.name}_log ({self._entries})
            USING parquet PARTITIONED BY (run string) LOCATION {{location}}
            """,
            location=f"{self.path}/log",
        )
        self._expose()

    def _expose(self) -> None:
        """Create or replace the view over the current runs.

        The oldest run is the largest, so it is anti-joined with newer keys instead of aggregated.
        """
        log = f"{self.name}_log"
        keys = ", ".join(self.keys)
        runs = [f"'{run.removeprefix('run=')}'" for run in self._current.runs]
        if runs:
            partitions = " ".join(f"PARTITION (run = {run})" for run in runs)
            self.spark.sql(f"ALTER TABLE {log} ADD IF NOT EXISTS {partitions}")
        oldest, newer = (
            ", ".join(run_ids) or "NULL" for run_ids in (runs[:1], runs[1:])
        )
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {self.name} AS
            SELECT {keys}, {", ".join(self.values)}
            FROM {log} ANTI JOIN (SELECT {keys} FROM {log} WHERE run IN ({newer})) USING ({keys})
            WHERE run = {oldest}
            UNION ALL
            SELECT {keys}, {", ".join(self._latest_values())}
            FROM {log} WHERE run IN ({newer}) GROUP BY {keys}
            """)

    def _mark(self, run: str, commit: _Commit) -> None:
        """Write the commit metadata, then a marker that is empty so its creation is atomic."""
        write_text(
            self.spark,
            f"{self.path}/log/{run}/_commit.json",
            json.dumps(asdict(commit)),
        )
        write_text(self.spark, f"{self.path}/commits/{run}")
        self._recent.append(commit)

    def _markers(self) -> list[str]:
        if list_names(self.spark, f"{self.path}/markers"):
            raise ValueError(
                f"{self.path} has the bucketed layout of version 0.1: load it anew"
            )
        names = list_names(self.spark, f"{self.path}/commits")
        return sorted(
            names, key=lambda run: int(run.removeprefix("run=").split("-")[0])
        )

    def _load(self, run: str) -> _Commit:
        return _Commit(
            **json.loads(read_text(self.spark, f"{self.path}/log/{run}/_commit.json"))
        )

    def _needed(self) -> set[str]:
        return {
            *self._current.changes,
            *(run for commit in self._recent for run in commit.runs),
        }

    def _remove_own_superseded(self) -> None:
        for run in self._written - self._needed():
            for path in (f"{self.path}/commits/{run}", f"{self.path}/log/{run}"):
                fs, hadoop_path = resolve_hadoop_path(self.spark, path)
                fs.delete(hadoop_path, True)
            partition = f"PARTITION (run = '{run.removeprefix('run=')}')"
            self.spark.sql(f"ALTER TABLE {self.name}_log DROP IF EXISTS {partition}")
            self._written.remove(run)


def _key_ordinal(key: str, schema: StructType) -> Column:
    """Return a numeric expression that is monotonically non-decreasing in the key."""
    if isinstance(schema[key].dataType, TimestampNTZType):
        return epoch_seconds(col(key))
    if isinstance(schema[key].dataType, NumericType):
        return col(key).cast("double")
    raise ValueError(f"the first key, {key}, must be a number or a wall-clock time")
