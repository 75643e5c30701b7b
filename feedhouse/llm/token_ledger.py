"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm.tables import lookup, repartition_small_input
from feedhouse.llm.tokens import TokenCounter
from feedhouse.llm.words import sanitized_text
from feedhouse.operators.joins import union_all
from feedhouse.operators.ranking import keep_first
from feedhouse.sources.commits import CommitLog
from feedhouse.sources.files import ManagedFolder, StoragePath
from feedhouse.sources.literal import create_literal_table
from feedhouse.sources.scratch import materialize

_GROUP_COLUMNS = ["source", "lang", "tokenizer"]
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint"
)
_ENTRIES_SCHEMA = f"doc_id bigint, {_TOTALS_SCHEMA}"


class _Commit(NamedTuple):
    """A commit log record: digests of the batch ID and content, the output `folder`, and the storage layout."""

    batch: str
    content: str
    folder: str
    buckets: int
    has_snapshot: bool


class TokenLedger:
    """An incremental ledger of token counts that stores each batch's signed deltas and resulting totals.

    Only the documents in a batch are tokenized. Their previous entries are retracted, their new entries are added,
    and the net delta is applied to the latest totals. Commits are atomic: a batch claims the next log version only
    after its tables are written, so a failed job leaves the ledger unchanged. When concurrent writers race for a
    version, one succeeds and the others retry on top of its commit.

    Entries are hash-partitioned by ID into `buckets`, and a batch reads only the buckets containing its documents.
    The first batch fixes the bucket count; use about one per hundred million documents, and at least a few dozen.
    Every `snapshot_every` batches, the entries are compacted into a snapshot, which bounds how much history is read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | StoragePath,
        tokenizers: Mapping[str, TokenCounter],
        snapshot_every: int = 16,
        buckets: int = 32,
    ):
        if not tokenizers or min(snapshot_every, buckets) < 1:
            raise ValueError(
                "A ledger needs at least one tokenizer version, one bucket and one batch per snapshot."
            )
        self.spark = spark
        self.root = StoragePath(spark, str(folder))
        self.tokenizers = dict(tokenizers)
        self.snapshot_every = snapshot_every
        self.buckets = buckets
        self._log = CommitLog(self.root / "commits")

    def commit(
        self,
        batch_id: str | int,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Commit a batch of upserts (`doc_id`, `text`, `source`, `lang`) and deletes (`doc_id`).

        Commits are idempotent: replaying a batch changes nothing and returns False. Reusing its ID with different
        content raises ValueError. An update retracts the document's counts for all tokenizer versions and recounts
        it with this ledger's tokenizers.

        Null text has zero tokens, and a null source or language forms its own group. Rows with a null ID cannot be
        tracked and are ignored, as are deletes of unknown IDs. For duplicate IDs within a batch, a delete takes
        precedence, then the row with the most tokens. Text is never truncated. An empty batch leaves totals unchanged.
        """
        changes = self._changes(upserts, deletes)
        doc_counts = None
        batch_digest = _digest(batch_id)
        content_digest = _digest(sorted(self.tokenizers), _checksum(changes))
        while True:
            commits = self._commits()
            if existing_commit := next(
                (commit for commit in commits if commit.batch == batch_digest), None
            ):
                if existing_commit.content != content_digest:
                    raise ValueError(
                        f"Batch {batch_id} was already committed to {self.root} with other content."
                    )
                return False
            doc_counts = self._counted(changes) if doc_counts is None else doc_counts
            version = len(commits) + 1
            folder = ManagedFolder(self.root, "batch")
            buckets = commits[0].buckets if commits else self.buckets
            commit = _Commit(
                batch_digest,
                content_digest,
                folder.name,
                buckets,
                version % self.snapshot_every == 0,
            )
            self._write_tables(commit, doc_counts, commits)
            if self._log.commit(version, commit._asdict()):
                return True
            folder.remove()

    def totals(self) -> DataFrame:
        """Return `n_docs` and `n_tokens` for each non-empty (`source`, `lang`, `tokenizer`) group."""
        return self._totals(self._commits())

    def counts(self) -> DataFrame:
        """Return the current `n_tokens` for each document and tokenizer version."""
        return _sum_signed_entries(
            self._entries(self._commits()), ["doc_id", *_GROUP_COLUMNS]
        ).drop("n_docs")

    def superseded_folders(self) -> list[str]:
        """Return the batch folders superseded by the latest snapshot, which a retention job can delete."""
        commits = self._commits()
        return [
            str(self.root / commit.folder)
            for commit in commits[
                : len(commits) - len(_commits_since_snapshot(commits))
            ]
        ]

    def _changes(
        self, upserts: DataFrame | None, deletes: DataFrame | None
    ) -> DataFrame:
        dfs = [
            self._read(
                [],
                "doc_id bigint, source string, lang string, text string, deleted boolean",
            )
        ]
        if upserts is not None:
            group_cols = (F.col(name).cast("string") for name in ("source", "lang"))
            dfs.append(
                upserts.select(
                    "doc_id",
                    *group_cols,
                    sanitized_text(),
                    F.lit(False).alias("deleted"),
                )
            )
        if deletes is not None:
            dfs.append(
                deletes.select(
                    "doc_id", F.lit("").alias("text"), F.lit(True).alias("deleted")
                )
            )
        return union_all(dfs).dropna(subset="doc_id")

    def _counted(self, changes: DataFrame) -> DataFrame:
        """Replace `text` with per-tokenizer `counts`, deduplicate by `doc_id` and materialize the result."""
        counts = [
            F.struct(
                F.lit(version).alias("tokenizer"),
                counter(F.col("text")).cast("bigint").alias("n_tokens"),
            )
            for version, counter in sorted(self.tokenizers.items())
        ]
        doc_counts = (
            repartition_small_input(changes)
            .withColumn("counts", F.array(*counts))
            .drop("text")
        )
        return materialize(
            keep_first(
                doc_counts,
                ["doc_id"],
                [F.desc("deleted"), F.desc("counts"), "source", "lang"],
            )
        )

    def _write_tables(
        self, commit: _Commit, doc_counts: DataFrame, prior_commits: list[_Commit]
    ) -> None:
        deltas = doc_counts.where("NOT deleted").select(
            "doc_id",
            "source",
            "lang",
            F.lit(1).cast("bigint").alias("n_docs"),
            F.inline("counts"),
        )
        if prior_commits:
            affected_buckets = {
                row.bucket
                for row in doc_counts.select(_bucket(commit)).distinct().collect()
            }
            existing = lookup(
                self._entries(prior_commits, affected_buckets),
                doc_counts.select("doc_id"),
                "doc_id",
                "semi",
            )
            retractions = existing.withColumns(
                {name: -F.col(name) for name in ("n_docs", "n_tokens")}
            )
            deltas = _sum_signed_entries(
                deltas.unionByName(retractions), ["doc_id", *_GROUP_COLUMNS]
            )
        self._write_entries(commit, "deltas", deltas)
        deltas = self._read([self._path(commit, "deltas")], _ENTRIES_SCHEMA).drop(
            "bucket"
        )
        totals = _sum_signed_entries(
            self._totals(prior_commits).unionByName(deltas.drop("doc_id")),
            _GROUP_COLUMNS,
        )
        totals.write.parquet(str(self._path(commit, "totals")))
        if commit.has_snapshot:
            snapshot = _sum_signed_entries(
                self._entries(prior_commits).unionByName(deltas),
                ["doc_id", *_GROUP_COLUMNS],
            )
            self._write_entries(commit, "snapshot", snapshot)

    def _write_entries(self, commit: _Commit, table: str, entries: DataFrame) -> None:
        """Write entries by bucket, rebalancing so small buckets get one file and large ones are split across tasks."""
        bucketed = entries.withColumn("bucket", _bucket(commit)).hint(
            "rebalance", "bucket"
        )
        writer = bucketed.sortWithinPartitions("bucket", "doc_id").write
        writer.partitionBy("bucket").parquet(str(self._path(commit, table)))

    def _commits(self) -> list[_Commit]:
        return [_Commit(**entry) for entry in self._log.read_all()]

    def _totals(self, commits: list[_Commit]) -> DataFrame:
        return self._read(
            [self._path(commit, "totals") for commit in commits[-1:]], _TOTALS_SCHEMA
        )

    def _entries(
        self, commits: list[_Commit], buckets: set[int] | None = None
    ) -> DataFrame:
        """Read the latest snapshot and subsequent deltas, optionally pruned to `buckets`."""
        tables = [
            self._path(commit, "snapshot" if commit.has_snapshot else "deltas")
            for commit in _commits_since_snapshot(commits)
        ]
        paths = [table / name for table in tables for name in table.glob("bucket=*")]
        selected_paths = [
            path
            for path in paths
            if buckets is None or int(path.name.removeprefix("bucket=")) in buckets
        ]
        return self._read(selected_paths, _ENTRIES_SCHEMA)

    def _path(self, commit: _Commit, table: str) -> StoragePath:
        return self.root / commit.folder / table

    def _read(self, paths: list[StoragePath], schema: str) -> DataFrame:
        if not paths:
            return create_literal_table(
                self.spark, schema, [[None] * len(schema.split(","))]
            ).limit(0)
        return self.spark.read.schema(schema).parquet(*map(str, paths))


def _bucket(commit: _Commit) -> Column:
    return F.pmod(F.xxhash64("doc_id"), commit.buckets).alias("bucket")


def _commits_since_snapshot(commits: list[_Commit]) -> list[_Commit]:
    return commits[
        max(
            (index for index, commit in enumerate(commits) if commit.has_snapshot),
            default=0,
        ) :
    ]


def _sum_signed_entries(entries: DataFrame, key: list[str]) -> DataFrame:
    """Sum signed entries by `key` and drop groups that net to zero."""
    sums = entries.groupBy(*key).agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    return sums.where("n_docs != 0 OR n_tokens != 0")


def _checksum(changes: DataFrame) -> tuple:
    """Compute a checksum that is independent of row order."""
    row_hash = F.xxhash64(*changes.columns, F.isnull("source"))
    return tuple(
        changes.agg(F.count("*"), F.sum(row_hash.cast("decimal(38, 0)"))).first()
    )


def _digest(*values: object) -> str:
    return hashlib.sha256(" ".join(map(str, values)).encode()).hexdigest()[:32]
