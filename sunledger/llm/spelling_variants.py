"""Group rare spellings under frequent words at edit distance 1.

Candidate pairs come from the asymmetric signatures of Qin et al., "Efficient Exact Edit Similarity
Query Processing with the Asymmetric Signature Scheme". The shorter word of a pair is split into two
disjoint chunks and the other into positional q-grams. One edit changes at most one chunk, so the
other chunk matches a q-gram within one position. Words are blocked by chunk, and candidate pairs
are verified within each block.

Many words may share a chunk. Their edit must then lie in the remainder of the word, so an oversized
block is split recursively on the remainders until it is small enough or one character is left.
"""

import string

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    left,
    length,
    levenshtein,
    lit,
    regexp_extract_all,
    struct,
    substr,
    translate,
    when,
)

from sunledger.llm.frames import clean_text, skewed_join
from sunledger.operators.joins import join_summary, stack
from sunledger.workspace import materialise, checkpoint_with_size, get_checkpoint_bytes

LATIN_WORD_PATTERN = "[A-Za-zÀ-ÿ]+"

# Words in a block share the prefix ``head`` and the suffix ``tail``. Between the two, the shorter
# words have ``open`` characters and the longer words have one more.
_BLOCK_KEYS = ["head", "tail", "open"]
# A block's q-gram limit is this multiple of its chunk limit.
_GRAMS_PER_CHUNK = 64


def extract_word_occurrences(
    docs: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Return ``doc_id, word`` for every match in the full ``text``, lower-casing only A-Z.

    Null or empty texts produce no rows. Repeated texts are not deduplicated.
    """
    matches = regexp_extract_all(clean_text("text"), lit(pattern), 0)
    word = col("word")
    # translate() is slow, so apply it only to the few words that contain upper-case letters.
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = when(word.rlike("[A-Z]"), translated).otherwise(word)
    return docs.select("doc_id", explode(matches).alias("word")).withColumn(
        "word", lowercased
    )


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return ``word, n`` for words that meet ``min_length`` (in code points) and ``min_count``."""
    long_words = occurrences.filter(length("word") >= min_length)
    counts = long_words.groupBy("word").agg(count("*").alias("n"))
    return counts.filter(col("n") >= min_count)


def group_variants(
    word_counts: DataFrame, min_ratio: float = 2, block_words: int = 64
) -> DataFrame:
    """Return ``word, form, root, n, n_near, form_n`` for each distinct word in ``word, n``.

    Two words are neighbours if they differ by one code point insertion, deletion or substitution;
    ``n_near`` counts a word's neighbours. Its ``form`` is the neighbour with the largest ``n``
    (ties broken by code-point order), provided that it is at least ``min_ratio`` times as frequent;
    otherwise ``form`` and ``form_n`` are null. ``root`` is the end of the word's chain of forms.

    Counts of duplicate words are summed. Rows with a null or empty word, or without a positive
    count, are dropped. Words may have any length. Other columns are ignored, and empty input gives
    an empty result. ``block_words`` affects only the query plan; see ``find_single_edit_pairs``.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must be above 1, or forms could lead in a circle")
    valid_words = word_counts.filter((col("word") != "") & (col("n") > 0))
    word_counts = materialise(valid_words.groupBy("word").agg(F.sum("n").alias("n")))

    def build_edge(source: str, target: str) -> Column:
        neighbour = struct(
            (-col(f"{target}_n")).alias("rarity"), col(target).alias("word")
        )
        return struct(col(source).alias("word"), neighbour.alias("rival"))

    symmetric_edges = inline(
        array(build_edge("one", "other"), build_edge("other", "one"))
    )
    best_word = col("best.word")
    best_count = -col("best.rarity")
    meets_ratio = best_count >= min_ratio * col("n")
    forms = materialise(
        stack(
            word_counts,
            find_single_edit_pairs(word_counts, block_words).select(symmetric_edges),
        )
        .groupBy("word")
        .agg(
            F.max("n").alias("n"),
            count("rival").alias("n_near"),
            F.min("rival").alias("best"),
        )
        .withColumns(
            {
                "form": when(meets_ratio, best_word),
                "form_n": when(meets_ratio, best_count),
            }
        )
        .drop("best")
    )
    root = coalesce("root", "word").alias("root")
    with_roots = forms.join(_resolve_roots(forms).hint("merge"), "word", "left")
    return with_roots.select("word", "form", root, "n", "n_near", "form_n")


def find_single_edit_pairs(word_counts: DataFrame, block_words: int = 64) -> DataFrame:
    """Return each word pair at edit distance 1 once, as ``one, one_n, other, other_n``.

    ``word_counts`` must have one ``word, n`` row per word. Each q-gram is compared with at most
    ``block_words`` chunks, or with one per letter of the alphabet if its block cannot be split.
    """
    longer_by = explode(lit([0, 1]))
    entries = word_counts.withColumn("longer_by", longer_by).select(
        lit("").alias("head"),
        lit("").alias("tail"),
        (length("word") - col("longer_by")).alias("open"),
        col("word").alias("rest"),
        "longer_by",
        "n",
    )
    final_entries = [entries.filter(col("open") == 1)]
    entries_to_split = entries.filter(col("open") > 1)
    while True:
        entries = materialise(_expand_signatures(entries_to_split))
        load = greatest(count_if(col("longer_by") == 0), count("*") / _GRAMS_PER_CHUNK)
        block_loads = (
            entries.filter(col("open") > 1).groupBy(_BLOCK_KEYS).agg(load.alias("load"))
        )
        oversized_blocks = checkpoint_with_size(
            block_loads.filter(col("load") > block_words).drop("load")
        )
        if not get_checkpoint_bytes(oversized_blocks):
            return _verified(stack(*final_entries, entries))
        final_entries.append(
            join_summary(entries, oversized_blocks, _BLOCK_KEYS, "left_anti")
        )
        entries_to_split = join_summary(
            entries, oversized_blocks, _BLOCK_KEYS, "left_semi"
        )


def _expand_signatures(entries: DataFrame) -> DataFrame:
    """Assign each word to two sub-blocks by moving part of its ``rest`` to ``head`` or ``tail``.

    For a block's shorter words, those parts are the two chunks. For a longer word, only two
    positional q-grams can match an unchanged chunk: the one at the first chunk's position, and the
    one at the second chunk's position plus one for the insertion. No others are generated.
    """
    first_size = expr("int(open div 2)")
    second_size = col("open") - first_size
    second_offset = first_size + col("longer_by")
    prefix_signature = struct(
        concat("head", left("rest", first_size)).alias("head"),
        col("tail"),
        second_size.alias("open"),
        substr("rest", first_size + 1).alias("rest"),
    )
    suffix_signature = struct(
        col("head"),
        concat(substr("rest", second_offset + 1), "tail").alias("tail"),
        first_size.alias("open"),
        left("rest", second_offset).alias("rest"),
    )
    return entries.select(
        inline(array(prefix_signature, suffix_signature)), "longer_by", "n"
    )


def _verified(entries: DataFrame) -> DataFrame:
    """Join chunks to q-grams and keep the pairs at edit distance 1.

    To avoid duplicates, a pair is emitted only by the block whose ``rest`` holds its first mismatch.
    """
    chunk_rest = col("one")
    gram_rest = col("other")
    chunks = entries.filter("longer_by = 0").selectExpr(
        *_BLOCK_KEYS, "rest AS one", "n AS one_n"
    )
    grams = entries.selectExpr(
        *_BLOCK_KEYS, "rest AS other", "n AS other_n", "longer_by"
    )
    is_ordered = (col("longer_by") == 1) | (chunk_rest < gram_rest)
    has_first_mismatch = (col("tail") == "") | ~gram_rest.startswith(chunk_rest)
    candidates = grams.join(chunks.hint("merge"), _BLOCK_KEYS)
    return candidates.filter(
        is_ordered & has_first_mismatch & (levenshtein(chunk_rest, gram_rest, 1) == 1)
    ).select(
        concat("head", chunk_rest, "tail").alias("one"),
        "one_n",
        concat("head", gram_rest, "tail").alias("other"),
        "other_n",
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Return ``word, root`` for words with a form, using pointer jumping (path doubling)."""
    paths = forms.filter(col("form").isNotNull()).select(
        "word", col("form").alias("root")
    )
    while True:
        observation = Observation()
        extended_paths = skewed_join(
            paths, paths.toDF("root", "beyond").hint("merge"), "root", "left"
        )
        extended_paths = extended_paths.observe(
            observation, count("beyond").alias("moved")
        )
        paths = materialise(
            extended_paths.select("word", coalesce("beyond", "root").alias("root"))
        )
        if not observation.get["moved"]:
            return paths
