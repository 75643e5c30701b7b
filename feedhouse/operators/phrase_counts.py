"""Document frequencies of word unigrams and bigrams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.text import spaced_words


def phrase_counts(df: DataFrame, text_col: str, flag_col: str) -> DataFrame:
    """Count the `flagged` and `unflagged` documents containing each `phrase`, as defined by `words_and_pairs`.

    `flag_col` must be non-null. Exploding to one row per phrase occurrence would dominate the cost, so each task
    dictionary-encodes the words in a batch, counts the integer codes, and decodes only the distinct phrases.
    """

    def count_phrases(batches):
        for batch in batches:
            tokens = pc.split_pattern(batch[0], " ")
            encoded_tokens = tokens.flatten().dictionary_encode()
            vocab = encoded_tokens.dictionary.cast(pa.string())
            codes = np.asarray(encoded_tokens.indices, dtype=np.int64)
            doc_ids = np.asarray(pc.list_parent_indices(tokens))
            flags = np.asarray(batch[1])
            is_word = np.asarray(pc.not_equal(vocab, ""))[codes]
            yield count_documents(vocab, codes[is_word], doc_ids[is_word], flags)

            is_bigram = is_word[:-1] & is_word[1:] & (doc_ids[:-1] == doc_ids[1:])
            bigrams = pa.array(
                (codes[:-1] * len(vocab) + codes[1:])[is_bigram]
            ).dictionary_encode()
            bigram_words = map(
                vocab.take, np.divmod(np.asarray(bigrams.dictionary), len(vocab))
            )
            bigram_codes = np.asarray(bigrams.indices, dtype=np.int64)
            yield count_documents(
                pc.binary_join_element_wise(*bigram_words, " "),
                bigram_codes,
                doc_ids[1:][is_bigram],
                flags,
            )

    def count_documents(phrases, codes, doc_ids, flags):
        occurrences = np.sort(doc_ids * len(phrases) + codes)
        doc_ids, codes = np.divmod(
            occurrences[np.diff(occurrences, prepend=-1) > 0], len(phrases)
        )
        is_flagged = flags[doc_ids]
        flagged, unflagged = (
            np.bincount(codes[mask], minlength=len(phrases))
            for mask in (is_flagged, ~is_flagged)
        )
        counts = pa.record_batch(
            {"phrase": phrases, "flagged": flagged, "unflagged": unflagged}
        )
        return counts.filter(flagged + unflagged > 0)

    documents = df.dropna(subset=text_col).select(
        spaced_words(text_col).alias("words"), F.col(flag_col).alias("flag")
    )
    batch_counts = documents.mapInArrow(
        count_phrases, "phrase string, flagged bigint, unflagged bigint"
    )
    return batch_counts.groupBy("phrase").agg(
        *(F.sum(name).alias(name) for name in ("flagged", "unflagged"))
    )
