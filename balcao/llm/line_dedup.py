"""Line-level deduplication using an exact set-similarity join (PPJoin; Xiao et al., 2008).

Each line is treated as a set of words. With words in a global order of ascending frequency, two similar lines must
share a word within short prefixes, so only prefixes are joined. Length, positional and bitmap filters prune nearly all
false positives, and the remaining candidates are verified by Jaccard similarity on the actual words. The filters
produce no false negatives. The implementation is pure Spark SQL.

Duplicate groups are never expanded into all pairs. Exact duplicates are reduced to their first occurrence before the
shuffle, and each line is compared with the earliest line for each of its prefix words before falling back to the full
posting lists. Posting lists too large for one task are salted, so no task holds an entire group.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from balcao.functions.expressions import create_literal_df, named
from balcao.llm.runtime import materialize_for_join, stored
from balcao.operators.joins import hot_keys, null_safe_join, lookup

JACCARD_THRESHOLD = 0.8
# Number of hash bits that select a word's frequency counter, which bounds per-task memory.
# Collisions overestimate word frequencies, which adds candidates but never changes the result.
COUNTER_BITS = 19
MAX_COUNTER_BITS = 24

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_POSTING_COLUMNS = ["list", "line", "size", "position", "bitmap", "half_bitmap"]
# Lines with up to this many distinct words count as exact duplicates regardless of word order, repetition and spacing.
# Longer lines must have identical content; the similarity join catches the rest.
_SHORT_LINE = 8
# A single bitmap is a weak filter for long lines. They get a second bitmap over half their words, and must share one
# extra prefix word per _WORDS_PER_EXTRA_MATCH words.
_LONG_LINE = 64
_WORDS_PER_EXTRA_MATCH = 64
# Words with at least this many occurrences have long posting lists.
_HOT_WORD_THRESHOLD = 1024


def dedupe_lines(
    documents: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    counter_bits: int = COUNTER_BITS,
) -> DataFrame:
    """Remove each line of ``text`` whose Jaccard similarity to any earlier line is at least ``threshold``.

    Lines are split on line feeds, and words on spaces, tabs and carriage returns. Matching is case-sensitive. Lines are
    ordered by ``doc_id`` (nulls last), then by line number, and removed lines still count as earlier lines. Blank lines
    and null or empty texts are preserved. A text becomes empty if all its lines are removed.

    Every row is preserved, with ``lines_removed`` added or overwritten and other columns unchanged. Rows with the same
    ID and text are treated as one document and get the same result. Different texts sharing an ID are ordered by hash.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    if not 1 <= counter_bits <= MAX_COUNTER_BITS:
        raise ValueError(f"counter_bits must lie between 1 and {MAX_COUNTER_BITS}")
    bounds = _JaccardBounds(threshold)
    word_order = _WordOrder(documents, counter_bits)
    keyed_df = documents.select(
        "doc_id", xxhash64("text").alias("text_hash"), "text", struct("*").alias("row")
    )
    unique_df = stored(_drop_exact_duplicates(keyed_df, word_order, bounds))
    retained_lines_df = (
        unique_df.join(
            materialize_for_join(
                _find_near_duplicate_lines(keyed_df, unique_df, word_order, bounds),
                "24",
            ),
            "line",
            "left_anti",
        )
        .groupBy(*_DOCUMENT_KEY)
        .agg(*named(numbers="sort_array(collect_list(number))"))
    )
    text_expr = "if(size(numbers) = size(lines), text, array_join(transform(numbers, number -> lines[number]), '\\n'))"
    return (
        _join_line_numbers(keyed_df, retained_lines_df, "left")
        .withColumn("numbers", expr("coalesce(numbers, array())"))
        .select(
            col("row")
            .withField("text", expr(f"if(text IS NULL, NULL, {text_expr})"))
            .withField(
                "lines_removed",
                expr("if(text IS NULL, 0, size(lines) - size(numbers))"),
            )
            .alias("row")
        )
        .select("row.*")
    )


class _JaccardBounds:
    """Builds integer-arithmetic SQL for the bounds a Jaccard threshold implies on lines aliased ``a`` and ``b``."""

    def __init__(self, threshold: float) -> None:
        self._over, self._under = (
            Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )
        divisor = self._over + self._under
        self._overlap = f"(((bigint(a.size) + b.size) * {self._over} + {divisor - 1}) DIV {divisor})"
        self.prefix_matches = f"least(1 + least(a.size, b.size) DIV {_WORDS_PER_EXTRA_MATCH}, {self._overlap})"

    def prefix_length(self, size_expr: str) -> str:
        max_unmatched = (
            f"bigint({size_expr}) * {self._under - self._over} DIV {self._under}"
        )
        return f"int({max_unmatched} + 1 + {size_expr} DIV {_WORDS_PER_EXTRA_MATCH})"

    def in_position(self) -> str:
        """Return the positional filter, which requires enough words after the shared word in both lines."""
        return f"least(a.size - a.position, b.size - b.position) + {self.prefix_matches} > {self._overlap}"

    def may_match(self) -> str:
        """Return the prefix, bitmap and length filters. Each word in the symmetric difference flips one XOR bit."""
        numerator, denominator = self._over, self._under
        full_xor = "a.bitmap ^ b.bitmap"
        half_xor = "a.half_bitmap ^ b.half_bitmap"
        within_bound = f"* {denominator + numerator}L <= (bigint(a.size) + b.size) * {denominator - numerator}"
        return f"""
            a.list = b.list
            AND bit_count({full_xor}) {within_bound}
            AND coalesce(bit_count({half_xor}) + bit_count({full_xor} ^ {half_xor}), 0) {within_bound}
            AND a.size * {denominator}L >= b.size * {numerator}L AND b.size * {denominator}L >= a.size * {numerator}L
        """

    def matches(self, overlap_expr: str, size_sum_expr: str) -> str:
        return f"{overlap_expr} * {self._over + self._under}L >= {size_sum_expr} * {self._over}L"


def _split_on_spaces(line_expr: str) -> str:
    """Return SQL that splits on single spaces, which avoids a regex. Consecutive spaces yield empty strings."""
    return f"split({line_expr}, ' ')"


def _word_set(line_expr: str) -> str:
    return f"array_except({_split_on_spaces(line_expr)}, array(''))"


def _normalize_whitespace(text_expr: str) -> str:
    """Return SQL that replaces each tab and carriage return with a space."""
    replace_expr = rf"replace(replace({text_expr}, '\t', ' '), '\r', ' ')"
    return rf"if(contains({text_expr}, '\t') OR contains({text_expr}, '\r'), {replace_expr}, {text_expr})"


class _WordOrder:
    """Maps the words of a corpus to 32-bit sort keys in order of ascending frequency.

    The high bits of a word's hash select its counter, and its key is the hash with those bits replaced by the counter's
    rank. Words with colliding keys remain separate elements of a line. The filters cannot distinguish them, which only
    adds candidates.
    """

    def __init__(self, documents: DataFrame, counter_bits: int) -> None:
        num_counters = 1 << counter_bits
        self._low_bits = 32 - counter_bits
        flat_text_expr = rf"replace({_normalize_whitespace('text')}, '\n', ' ')"
        words_df = documents.selectExpr(
            f"explode({_split_on_spaces(flat_text_expr)}) AS word"
        )
        counter_ids_df = words_df.selectExpr(
            f"{self._counter('hash(word)')} AS id"
        ).union(documents.sparkSession.range(num_counters))
        counts_df = counter_ids_df.groupBy("id").agg(
            *named(seen=f"least(count(*), {(1 << 62) // num_counters})")
        )
        # Pack each pair into one integer, because Spark sorts primitives many times faster than structs.
        by_frequency = f"sort_array(collect_list(seen * {num_counters} + id))"
        by_counter = f"sort_array(transform({by_frequency}, (entry, rank) -> entry % {num_counters} * {num_counters} + rank))"
        xor_mask_expr = f"shiftleft(int(entry % {num_counters} - {num_counters // 2}) ^ id, {self._low_bits})"
        lookup_df = counts_df.selectExpr(
            f"transform({by_counter}, (entry, id) -> {xor_mask_expr}) AS flips",
            f"count_if(seen < {_HOT_WORD_THRESHOLD}) AS uncrowded",
        )
        # If all counters fit in Spark's first-level hash map, each word needs one lookup instead of two.
        spark_conf = {
            "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(
                min(max(counter_bits, 16), 20)
            )
        }
        self._table = stored(lookup_df, spark_conf)
        self.first_crowded = (
            self._table.select("uncrowded").first()[0] - num_counters // 2
        ) << self._low_bits

    def with_keys(self, lines_df: DataFrame) -> DataFrame:
        """Add ``keys``, the ascending sort keys of the distinct words in each line's ``content``."""
        # Spark only uses its primitive sort if the keys are non-nullable.
        key_expr = f"hash ^ coalesce(flips[{self._counter('hash')}], 0)"
        keys_expr = f"sort_array(transform(transform({_word_set('content')}, word -> hash(word)), hash -> {key_expr}))"
        # The two projections must collapse, or the table is copied to every row. They do if content is a plain column.
        xor_masks = self._table.select("flips").scalar()
        return lines_df.withColumn("flips", xor_masks).selectExpr(
            *lines_df.columns, f"{keys_expr} AS keys"
        )

    def _counter(self, hash_expr: str) -> str:
        return f"shiftrightunsigned({hash_expr}, {self._low_bits})"


class _PostingLists:
    """Assigns postings their join key, ``list``, which packs a word key and a salt (0 unless the word is hot).

    Hot words are detected by sampling, which affects only partitioning. There is at most one per shuffle partition.
    """

    WORD = "int(shiftright(list, 32))"

    def __init__(self, words_df: DataFrame) -> None:
        hot_words = hot_keys(words_df, "word")
        self._salts = (
            broadcast(
                create_literal_df(
                    words_df.sparkSession, hot_words, "hot bigint, salts bigint"
                )
            )
            if hot_words
            else None
        )
        self.is_hot = "shiftleft(list, 32) != 0" if hot_words else "false"

    def spread(self, words_df: DataFrame) -> DataFrame:
        """Create a posting for each ``word`` of a line and assign it to one of that word's salted lists."""
        return self._listed(
            words_df, "coalesce(1 + pmod(xxhash64(line), salts), 0)"
        ).select(*_POSTING_COLUMNS)

    def repeated(self, postings_df: DataFrame) -> DataFrame:
        """Replicate each posting across all salts of its word."""
        words_df = postings_df.withColumn("word", expr(self.WORD))
        return self._listed(
            words_df, "explode(coalesce(sequence(1L, salts), array(0L)))"
        )

    def _listed(self, words_df: DataFrame, salt_expr: str) -> DataFrame:
        if self._salts is None:
            salted_df = words_df.withColumn("salt", lit(0))
        else:
            salted_df = words_df.join(
                self._salts, expr("xxhash64(word) = hot"), "left"
            ).withColumn("salt", expr(salt_expr))
        return salted_df.withColumn("list", expr("shiftleft(bigint(word), 32) | salt"))


def _drop_exact_duplicates(
    keyed_df: DataFrame, word_order: _WordOrder, bounds: _JaccardBounds
) -> DataFrame:
    """Return all blank lines and the first occurrence of every other line, with location, size, prefix and bitmaps."""
    lines_df = keyed_df.selectExpr(
        *_DOCUMENT_KEY,
        rf"posexplode(split({_normalize_whitespace('text')}, '\n')) AS (number, content)",
    )
    digest_expr = f"""CASE
        WHEN size(keys) = 0 THEN xxhash64(doc_id, text_hash, number)
        WHEN size(keys) <= {_SHORT_LINE} THEN xxhash64(sort_array({_word_set('content')}))
        ELSE xxhash64(content)
    END"""
    signatures_df = word_order.with_keys(lines_df).selectExpr(
        *_DOCUMENT_KEY,
        "number",
        "size(keys) AS size",
        f"slice(keys, 1, {bounds.prefix_length('size(keys)')}) AS prefix",
        f"{_bitmap('1L')} AS bitmap",
        f"if(size(keys) > {_LONG_LINE}, {_bitmap('if(key & 64 = 0, 0L, 1L)')}, NULL) AS half_bitmap",
        f"{digest_expr} AS digest",
    )
    rank_expr = "row_number() OVER (PARTITION BY digest, bitmap ORDER BY doc_id NULLS LAST, text_hash, number)"
    unique_df = signatures_df.selectExpr("*", f"{rank_expr} AS place").filter(
        "place = 1"
    )
    return unique_df.drop("place", "digest").withColumn(
        "line", monotonically_increasing_id()
    )


def _bitmap(bit_expr: str) -> str:
    """Return SQL for a 64-bit XOR bitmap of the ``keys`` where ``bit_expr`` is 1. Shifts use a key's low six bits."""
    return f"aggregate(keys, 0L, (bits, key) -> bits ^ shiftleft({bit_expr}, key))"


def _find_near_duplicate_lines(
    keyed_df: DataFrame,
    unique_df: DataFrame,
    word_order: _WordOrder,
    bounds: _JaccardBounds,
) -> DataFrame:
    """Return the ``line`` ID of each line in ``unique_df`` that is similar to an earlier line."""
    words_df = unique_df.selectExpr("*", "posexplode(prefix) AS (position, word)")
    posting_lists = _PostingLists(words_df)
    # With no null filters to infer, both sides of the self-join have the same plan and reuse one shuffle.
    postings_df = posting_lists.spread(words_df).fillna(
        0, ["list", "line", "size", "bitmap"]
    )
    # A semi join stops at the first match, so it finds the few candidate postings without enumerating pairs.
    # Skip the positional filter for frequent words, or each of many near-duplicates would scan all the others.
    is_frequent = f"shiftright(a.list, 32) >= {word_order.first_crowded}"
    join_condition = f"{bounds.may_match()} AND a.line != b.line AND ({bounds.in_position()} OR {is_frequent})"
    matched_df = postings_df.alias("a").join(
        postings_df.alias("b"), expr(join_condition), "left_semi"
    )
    # All postings of a hot word remain candidates, since their matches may have a different salt.
    hot_df = postings_df.filter(posting_lists.is_hot).withColumn(
        "partnered", lit(False)
    )
    locations_df = unique_df.selectExpr(
        "line",
        "struct(doc_id IS NULL AS unnumbered, doc_id, text_hash, number) AS place",
    )
    with_location_df = stored(
        matched_df.withColumn("partnered", lit(True))
        .union(hot_df)
        .join(locations_df, "line")
    )
    candidates_df = with_location_df.filter(
        f"partnered != ({posting_lists.is_hot})"
    ).drop("partnered")

    by_document = (
        candidates_df.select("place.*", "line").distinct().groupBy(*_DOCUMENT_KEY)
    )
    candidate_docs_df = _join_line_numbers(
        keyed_df,
        by_document.agg(*named(numbers="collect_list(struct(number, line))")),
        "inner",
    )
    contents_expr = "transform(numbers, wanted -> struct(wanted.line, lines[wanted.number] AS content))"
    contents_df = stored(
        candidate_docs_df.selectExpr(f"inline_outer({contents_expr})").withColumn(
            "content", expr(_normalize_whitespace("content"))
        )
    )

    by_word = with_location_df.filter("partnered").groupBy(expr(posting_lists.WORD))
    earliest_df = by_word.agg(
        *named(first=f"min(struct(place, {', '.join(_POSTING_COLUMNS)}))")
    ).select("first.*")
    confirmed_df = stored(
        _verify_candidates(
            candidates_df, posting_lists.repeated(earliest_df), contents_df, bounds
        )
    )
    remaining_df = candidates_df.join(confirmed_df, "line", "left_anti")
    return confirmed_df.union(
        _verify_candidates(
            posting_lists.repeated(remaining_df), candidates_df, contents_df, bounds
        )
    )


def _verify_candidates(
    later_df: DataFrame,
    earlier_df: DataFrame,
    contents_df: DataFrame,
    bounds: _JaccardBounds,
) -> DataFrame:
    """Join postings and return each ``line`` in ``later_df`` that is similar to a preceding line in ``earlier_df``."""
    pairs_df = (
        later_df.alias("a")
        .join(
            earlier_df.alias("b"),
            expr(
                f"{bounds.may_match()} AND {bounds.in_position()} AND b.place < a.place"
            ),
        )
        .groupBy(
            *named(
                line="a.line",
                other="b.line",
                sizes="bigint(a.size) + b.size",
                needed=bounds.prefix_matches,
            )
        )
        .count()
        .filter("count >= needed")
    )
    other_contents_df = contents_df.selectExpr(
        "line AS other", "content AS other_content"
    )
    pair_contents_df = lookup(
        lookup(pairs_df, other_contents_df, "other", "inner"),
        contents_df,
        "line",
        "inner",
    )
    overlap_expr = f"size(array_remove(array_intersect({_split_on_spaces('content')}, {_split_on_spaces('other_content')}), ''))"
    return (
        pair_contents_df.filter(bounds.matches(overlap_expr, "sizes"))
        .select("line")
        .distinct()
    )


def _join_line_numbers(
    keyed_df: DataFrame, line_numbers_df: DataFrame, how: str
) -> DataFrame:
    """Join documents to their ``numbers`` array in ``line_numbers_df`` and split their text into ``lines``."""
    joined_df = null_safe_join(
        keyed_df,
        materialize_for_join(line_numbers_df, "48 + 8 * size(numbers)"),
        _DOCUMENT_KEY,
        how,
    )
    return joined_df.selectExpr("*", "split(text, '\\n') AS lines")
