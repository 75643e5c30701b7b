"""Predefined corpus queries. Each takes a session and a directory of Parquet tables, and processes its entire input."""

from __future__ import annotations

import os
import string
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm import (
    decontamination,
    lines,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    sharding,
    toxicity,
    urls,
)
from feedhouse.llm.collocations import select_top_collocations, score_collocations
from feedhouse.llm.domains import fit_domains
from feedhouse.llm.filter_audit import audit_filters
from feedhouse.llm.heuristics import default_failure_conditions, compute_text_stats
from feedhouse.llm.phrases import count_phrases
from feedhouse.llm.tokens import TokenCounter, byte_pair_counter, count_words
from feedhouse.operators.joins import skew_join
from feedhouse.sources.literal import create_literal_table

NUM_SHARDS = 8
TOP_COLLOCATIONS = 2000

# Minimum classifier score for a positive prediction.
DECISION_THRESHOLD = 0.7

# Two documents may share a short line by chance, so it must appear in at least this many to count as boilerplate.
BOILERPLATE_MIN_DOCUMENTS = 3

# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

# DuckDB reference query for `url_verdicts`. The tests compare their results.
URL_VERDICTS_SQL = f"""
    WITH rules(rule_host, rule_path, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
    parts AS (
        SELECT page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
    FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

_LOWERED_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

# DuckDB reference query for `near_duplicate_groups`. Compares all sets that share a shingle, without hashing.
NEAR_DUPLICATE_GROUPS_SQL = rf"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all({_LOWERED_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
    placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS start FROM split),
    shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM placed
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
        QUALIFY start <= greatest(n - 4, 0)),
    sizes AS (SELECT doc_id, count(shingle) AS n FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY one, other),
    links AS MATERIALIZED (
        SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)),
    reach(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM split UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
    SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
    FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""

# DuckDB reference query for `benchmark_overlap`. Looks up every n-gram of every document, without prefiltering.
BENCHMARK_OVERLAP_SQL = rf"""
    WITH split AS (
        SELECT doc_id, item_id, regexp_extract_all({_LOWERED_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)),
    widths AS (SELECT list(DISTINCT least(len(words), 10)) FROM split WHERE doc_id IS NULL AND len(words) > 0),
    placed AS (
        SELECT * EXCLUDE (words), len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS start
        FROM (SELECT *, row_number() OVER () AS text_no FROM split)),
    stretches AS (
        SELECT doc_id, item_id, start, width, string_agg(word, ' ') OVER ahead AS passage
        FROM (SELECT *, unnest(if(doc_id IS NULL, [least(n, 10)], (FROM widths))) AS width FROM placed)
        WINDOW ahead AS (PARTITION BY text_no, width ORDER BY start ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING)
        QUALIFY start + width <= n),
    hits AS (
        SELECT doc.doc_id, item.item_id::VARCHAR AS item, unnest(range(doc.start, doc.start + doc.width)) AS word_no
        FROM stretches doc JOIN stretches item USING (passage) WHERE doc.doc_id IS NOT NULL AND item.doc_id IS NULL)
    SELECT doc_id, len(words) AS n_words, count(DISTINCT word_no) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
    FROM split LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL GROUP BY doc_id, n_words
"""

# DuckDB reference query for `filter_interactions`. Evaluates every document against every filter ordering.
FILTER_INTERACTIONS_SQL = r"""
    WITH RECURSIVE orders(filter_order) AS (
        SELECT '' UNION ALL SELECT filter_order || letter FROM orders
        JOIN (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter) ON NOT contains(filter_order, letter)),
    split AS (
        SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body, quality, toxic,
               regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words FROM documents LEFT JOIN labels USING (doc_id)),
    judged AS MATERIALIZED (
        SELECT part, quality, toxic, concat(
            if(len(words) < 50, 'A', ''), if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
            if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed FROM split),
    met AS (
        SELECT *, contains(failed, filter_order[step]) AS fails,
               translate(failed, filter_order[:step - 1], '') <> failed AS gone
        FROM judged, (SELECT *, unnest([1, 2, 3, 4, 5]) AS step FROM orders WHERE length(filter_order) = 5)),
    counted AS (
        SELECT part, filter_order, step, count(*) FILTER (NOT fails AND NOT gone) AS kept,
               count(*) FILTER (fails AND NOT gone) AS removed, count(*) FILTER (fails AND gone) AS redundant,
               count(*) FILTER (failed = filter_order[step]) AS unique_fails,
               count(*) FILTER (fails AND NOT gone AND quality = 1) AS good_lost,
               count(*) FILTER (fails AND NOT gone AND toxic = 1) AS toxic_lost FROM met GROUP BY 1, 2, 3)
    SELECT *, sum(removed) OVER (PARTITION BY part, filter_order[step])::BIGINT AS shapley FROM counted
"""

# DuckDB reference query for `top_collocations`. Enumerates and counts all phrases in each segment, without an index.
TOP_COLLOCATIONS_SQL = rf"""
    WITH pieces AS (
        SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
        FROM (SELECT coalesce(lang, 'und') AS lang,
                     unnest(regexp_split_to_array({_LOWERED_TEXT}, '[.,;:!?\x0A-\x0D]')) AS piece FROM documents)),
    counts AS MATERIALIZED (
        SELECT lang, words[start + 1:start + size] AS words, count(*) AS a
        FROM (SELECT *, unnest([1, 2, 3, 4]) AS size FROM (SELECT *, unnest(range(len(words))) AS start FROM pieces))
        WHERE start + size <= len(words) GROUP BY 1, 2 HAVING a >= 30),
    cuts AS (SELECT *, unnest(range(1, len(words))) AS k FROM counts),
    scored AS (
        SELECT own.lang, own.words, own.a, one.a AS l, other.a AS r,
               (2000000::HUGEINT * own.a // (l + r))::BIGINT AS score
        FROM cuts own JOIN counts one ON one.lang = own.lang AND one.words = own.words[:k]
        JOIN counts other ON other.lang = own.lang AND other.words = own.words[k + 1:]
        QUALIFY row_number() OVER (PARTITION BY own.lang, own.words ORDER BY score, k) = 1),
    inside AS (
        SELECT lang, words[start + 1:start + k] AS words, max(a) AS longer
        FROM (SELECT *, unnest(range(len(words) - k + 1)) AS start FROM cuts) GROUP BY 1, 2)
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(words, ' ')) AS rank,
           array_to_string(words, ' ') AS phrase, a, l, r, n, score
    FROM scored LEFT JOIN inside USING (lang, words)
    JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY 1) USING (lang)
    WHERE 100 * coalesce(longer, 0) < 80 * a QUALIFY rank <= {TOP_COLLOCATIONS}
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def standard_tokenizers(tokenizer_dir: str | None = None) -> dict[str, TokenCounter]:
    """Return word and byte-level BPE token counters. The vocabulary is read from `tokenizer_dir` or $TOKENIZER_DIR."""
    ranks_file = (
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken"
    )
    return {"words": count_words, "byte_bpe_50k": byte_pair_counter(ranks_file)}


def balanced_mixture(
    docs: DataFrame, outputs: Sequence[str] = mixing.OUTPUT_COLUMNS
) -> mixing.Mixture:
    """Weight sources and languages by the square root of their size. The language is predicted from the text."""
    return mixing.fit_mixture(docs, fit_domains(docs, docs, "lang"), outputs=outputs)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.where(F.col("vec_id") % 100 == 0), k=10
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen line sequences and boilerplate from each document, and report the removed positions."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.remove_repeated_runs(docs, min_documents=BOILERPLATE_MIN_DOCUMENTS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, 4)
    model = quality.fit_quality(
        docs,
        read_table(spark, data_dir, "labels").where(~is_held_out),
        metadata=["n_chars"],
    )
    return _apply_decision_threshold(quality.score_quality(docs, model), is_held_out)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, with a text checksum. Null text is treated as empty."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.text_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("key"),
    )
    return sharding.assign_shards(
        records, NUM_SHARDS, F.col("key"), F.col("size")
    ).select(
        *("doc_id", "size", "text_crc32", F.lit("bytes").alias("law")),
        *("shard", "slot", F.lit(None).cast("int").alias("grown_shard")),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, 3)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    return _apply_decision_threshold(toxicity.score_toxicity(docs, model), is_held_out)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a group, linking texts whose four-word shingles have Jaccard similarity of at least 0.8."""
    return near_duplicates.find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and add a digest of the matching item ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    overlap_df = decontamination.find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlap_df.select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate in `balanced_mixture`, its most likely domain, and the fit outcome."""
    mixture = balanced_mixture(read_table(spark, data_dir, "documents"))
    top_domain = F.array_max(
        F.arrays_zip(
            F.map_values("posterior").alias("p"), F.map_keys("posterior").alias("name")
        )
    )
    return mixture.documents.select(
        *("doc_id", "source", "n_tokens"),
        *(
            top_domain["name"].alias("domain"),
            top_domain["p"].alias("domain_posterior"),
            "rate",
            "copies",
        ),
        *(
            F.lit(mixture.outcome).alias("outcome"),
            F.lit(mixture.gap).alias("target_gap"),
        ),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule from `URL_RULES`. Unmatched pages are allowed."""
    rules = create_literal_table(
        spark, "host string, path string, verdict string", URL_RULES
    )
    return urls.apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents removed by the five `default_failure_conditions` (A to E) per source, ordering and step."""
    label_flags = {
        "good_lost": F.col("quality") == 1,
        "toxic_lost": F.col("toxic") == 1,
    }
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id")
    labels = labels.agg(
        *(F.bool_or(flag).alias(name) for name, flag in label_flags.items())
    )
    stats_df = skew_join(
        compute_text_stats(read_table(spark, data_dir, "documents"), "source"),
        labels,
        "doc_id",
        "left",
    )
    failure_conditions = dict(zip("ABCDE", default_failure_conditions().values()))
    return audit_filters(
        stats_df,
        failure_conditions,
        F.col("source"),
        {name: F.col(name) for name in label_flags},
    ).select(
        *("part", F.array_join("filter_order", "").alias("filter_order"), "step"),
        *("kept", "removed", "redundant", "unique_fails", *label_flags, "shapley"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top phrases per language, with count `a`, left and right part counts `l` and `r`, and word total `n`."""
    counts = count_phrases(
        read_table(spark, data_dir, "documents"), F.coalesce("lang", F.lit("und"))
    )
    return select_top_collocations(
        score_collocations(counts), TOP_COLLOCATIONS
    ).selectExpr(
        *("group AS lang", "bigint(rank) AS rank", "phrase"),
        *("count AS a", "left_count AS l", "right_count AS r", "n_words AS n", "score"),
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def _apply_decision_threshold(scored_df: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
