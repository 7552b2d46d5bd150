"""Exact and near-duplicate line removal across a corpus.

Lines are normalised to their words, and exact duplicates are collapsed before the search. Each
near-duplicate candidate (see :mod:`farflung.llm.line_candidates`) gets a SimHash (Charikar, 2002).
Lines that share a SimHash block are verified by edit distance, which links most near duplicates.
No block width gives full recall, so a second pass compares lines from different groups that share
a rare word n-gram. Implemented entirely in Spark SQL.
"""

from contextlib import AbstractContextManager, ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_remove,
    array_size,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    decode,
    explode,
    expr,
    get,
    greatest,
    inline_outer,
    isnotnull,
    least,
    length,
    levenshtein,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from farflung.llm.frames import (
    PLAIN_PARQUET_OPTIONS,
    evaluate_once,
    disable_two_level_agg,
    scratch_table,
    with_row_struct,
)
from farflung.llm.line_candidates import (
    max_edit_distance,
    candidate_lines,
    with_word_hashes,
)
from farflung.llm.linking import Similarity, pivot_groups, similar_groups
from farflung.plans.checkpoints import (
    Snapshot,
    compact_snapshot,
    short_lived_checkpoints,
)
from farflung.plans.joins import lookup_join
from farflung.plans.session import settings

_WORD_CHARS = r"\p{L}\p{M}\p{N}+<=>"
# A subset of _WORD_CHARS. An explicit character list matches much faster than Unicode categories.
_LATIN = "".join(filter(str.isalnum, map(chr, range(256))))
# Most separators are ASCII, so they can skip the Unicode category checks too.
_ASCII_SEPARATORS = "".join(
    f"\\x{code:02x}" for code in range(128) if chr(code) not in f"{_LATIN}+<=>"
)
# Each match is expensive, so one match spans consecutive space-separated words. Java runs greedy
# quantifiers in a tight loop, unlike possessive ones. Backtracking is limited to trailing spaces.
_WORD_START = f"(?![{_ASCII_SEPARATORS}])[{_WORD_CHARS}]"
_WORD = f"{_WORD_START}[{_LATIN} ]*(?:{_WORD_START}[{_WORD_CHARS} ]*)?(?<! )"
_WORD_WITHOUT_NUMBERS = r"\p{L}+[\p{L}\p{M}\p{N}]*"
# Two SimHashes share at least one block if their Hamming distance is below the number of blocks.
_SIMHASH_BITS = 32
_BLOCK_BITS = 8
_BITMAP_LONGS = 8
_ALIGNED_WORDS = 32
_MIN_CHUNKS = 8
# The cost of aligning the lines of two tiles is the product of their word counts.
_TILE_WORDS = 1 << 13
_CANDIDATES_PER_TASK = 1 << 15


def remove_repeated_lines(
    docs: DataFrame, min_similarity: float = 0.8, ignore_numbers: bool = False
) -> DataFrame:
    """Keep only the first occurrence, by ``doc_id`` and position, of each group of similar lines.

    Words are runs of letters, digits and the symbols ``+ < = >``. Case, whitespace and other
    punctuation are ignored. With ``ignore_numbers`` a word must start with a letter, so "Page 2"
    is a duplicate of "Page 1", but "Dose: 500 mg" is also a duplicate of "Dose: 5 mg".

    Two lines are linked if one minus their word-level edit distance, normalised by the longer
    line's word count, is at least ``min_similarity``. Groups are the connected components of linked
    and identical lines, and match the result of an all-pairs comparison.

    Returns every row with its cleaned ``text``, ``n_lines`` and ``n_removed``, overwriting existing
    columns of those names. Text is split on line feeds; lines without words are always kept. A null
    text stays null and has no lines. Null ids sort first. Rows with the same id and text are treated
    as one document and get the same result.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("need 0 < min_similarity <= 1")
    keyed_docs = with_row_struct(
        docs, "doc_id", "text", xxhash64("doc_id", "text").alias("doc")
    )
    with ExitStack() as stack, short_lived_checkpoints(docs.sparkSession) as keep:

        def materialize(df: DataFrame, name: str) -> DataFrame:
            return stack.enter_context(scratch_table(df, name, PLAIN_PARQUET_OPTIONS))

        word_pattern = _WORD_WITHOUT_NUMBERS if ignore_numbers else _WORD
        occurrences = materialize(
            _extract_line_occurrences(keyed_docs, word_pattern).drop("words"),
            "line-occurrences",
        )
        exact_duplicates = _find_exact_duplicate_lines(occurrences)
        lines = lookup_join(occurrences, exact_duplicates, ["node"], "left")
        lines = lines.where("chosen IS NULL OR chosen = serial").select(
            "node", "n_words", "codes"
        )
        if not exact_duplicates.is_small:
            lines = materialize(lines, "lines")
        with candidate_lines(lines, min_similarity) as raw_candidates:
            candidates = materialize(_with_fingerprints(raw_candidates), "candidates")
        with _scale_shuffle_partitions(candidates):
            groups = _group_similar_lines(candidates, min_similarity)
        lines_to_remove = keep(
            _find_lines_to_remove(occurrences, exact_duplicates, groups)
        )
    return _rewrite_docs(
        lookup_join(keyed_docs.select("row", "doc"), lines_to_remove, ["doc"], "left")
    )


def drop_repeated_lines(docs: DataFrame, **options: float | bool) -> DataFrame:
    """Apply :func:`remove_repeated_lines` as a filter, returning only the columns of ``docs``.

    Drops documents left blank by the removal, and updates the ``n_chars`` column if present.
    """
    cleaned = remove_repeated_lines(with_row_struct(docs, "doc_id", "text"), **options)
    is_changed = col("n_removed") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_changed, n_chars).otherwise(col("row.n_chars"))
        )
    filtered = cleaned.where(~is_changed | col("text").rlike(r"\S"))
    return filtered.select(row.alias("row")).select("row.*")


def _extract_line_occurrences(docs: DataFrame, word_pattern: str) -> DataFrame:
    """Return each line's position, single-spaced ``words`` and word hashes (``codes``).

    Lines without words are skipped. ``node`` is the hash of ``words``.
    """
    exploded_lines = posexplode(split("text", "\n")).alias("line_no", "line")
    extracted_words = array_join(
        regexp_extract_all(lower("line"), lit(word_pattern), 0), " "
    )
    spaces_collapsed = array_join(array_remove(split("words", " "), ""), " ")
    single_spaced = when(col("words").contains("  "), spaces_collapsed).otherwise(
        col("words")
    )
    lines = (
        docs.select("doc_id", "doc", exploded_lines)
        .withColumn("words", evaluate_once(extracted_words))
        .withColumn("words", evaluate_once(single_spaced))
        .where(col("words") != "")
        .withColumn("node", xxhash64("words"))
    )
    return with_word_hashes(lines).select(
        "doc_id",
        "doc",
        "line_no",
        monotonically_increasing_id().alias("serial"),
        "node",
        size("codes").alias("n_words"),
        "words",
        "codes",
    )


def _find_exact_duplicate_lines(occurrences: DataFrame) -> Snapshot:
    """Return lines that occur more than once, each with a representative ``chosen`` occurrence."""
    representative = when(count("*") > 1, F.min("serial")).alias("chosen")
    with disable_two_level_agg(occurrences.sparkSession):
        return compact_snapshot(
            occurrences.groupBy("node").agg(representative).where(isnotnull("chosen"))
        )


def _with_fingerprints(lines: DataFrame) -> DataFrame:
    """Add each line's ``simhash`` and a ``sketch`` holding its word count and a word bitmap.

    The sketch's ``n_hidden`` counts collisions: words whose bit was already set.
    """
    words = lines.select("node", explode("codes").alias("code"))
    hashes = words.select("node", xxhash64("code").alias("hash"))
    # Each sum packs the vote counts for two bits, one in each 32-bit half.
    bit_offsets = range(_SIMHASH_BITS // 2)
    packed_sums = [
        f"sum(shiftright(hash, {bit}) & {1 << 32 | 1})" for bit in bit_offsets
    ]
    votes = [
        f"(shiftright({total}, {shift}) & {(1 << 32) - 1})"
        for total in packed_sums
        for shift in (0, 32)
    ]
    bits = (f"if(2 * {n} > count(*), {1 << bit}L, 0)" for bit, n in enumerate(votes))
    bitmap = [
        f"bit_or(if((hash & {_BITMAP_LONGS - 1}) = {i}, "
        "shiftleft(1L, int(shiftrightunsigned(hash, 58))), 0))"
        for i in range(_BITMAP_LONGS)
    ]
    n_set_bits = " + ".join(f"bit_count({segment})" for segment in bitmap)
    sketch_fields = [
        "int(count(*)) AS n_words",
        f"int(count(*)) - ({n_set_bits}) AS n_hidden",
        *(f"{segment} AS bits_{i}" for i, segment in enumerate(bitmap)),
    ]
    fingerprints = hashes.groupBy("node").agg(
        expr(" + ".join(bits)).alias("simhash"),
        expr(f"struct({', '.join(sketch_fields)})").alias("sketch"),
    )
    return lines.join(fingerprints.hint("merge"), "node")


def _simhash_buckets() -> Column:
    """Return one bucket key per SimHash block. Short blocks are selective within a ``family``."""
    bucket_exprs = (
        f"xxhash64(family, {offset}, shiftright(simhash, {offset}) & {(1 << _BLOCK_BITS) - 1})"
        for offset in range(0, _SIMHASH_BITS, _BLOCK_BITS)
    )
    return expr(f"array({', '.join(bucket_exprs)})")


def _scale_shuffle_partitions(candidates: DataFrame) -> AbstractContextManager[None]:
    """Temporarily reduce the number of shuffle partitions to suit the candidate count.

    The session setting is sized for the full corpus and mostly adds overhead on this small subset.
    """
    spark = candidates.sparkSession
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        candidates.count() // _CANDIDATES_PER_TASK,
    )
    key = "spark.sql.shuffle.partitions"
    return settings(spark, {key: min(n_tasks, int(spark.conf.get(key)))})


def _group_similar_lines(candidates: DataFrame, min_similarity: float) -> Snapshot:
    similarity = Similarity(
        lambda a, b: _could_be_similar(a, b, min_similarity),
        lambda nodes: _encode_words_as_chars(
            lookup_join(candidates.select("node", "codes"), nodes, ["node"], "semi")
        ),
        lambda a, b: _are_similar(a, b, min_similarity),
        lambda line: length(line) / _TILE_WORDS,
    )
    simhash_groups = pivot_groups(candidates, _simhash_buckets(), similarity)
    return similar_groups(candidates, col("buckets"), similarity, known=simhash_groups)


def _could_be_similar(a: Column, b: Column, min_similarity: float) -> Column:
    """Prefilter a pair of lines by their sketches, with no false negatives.

    A bit set in only one bitmap implies a word that is missing from the other line.
    """
    max_words = greatest(a["n_words"], b["n_words"])
    min_overlap = max_words - max_edit_distance(max_words, min_similarity)
    bitmap_fields = (f"bits_{i}" for i in range(_BITMAP_LONGS))
    shared_bit_counts = (
        bit_count(a[name].bitwiseAND(b[name])) for name in bitmap_fields
    )
    max_overlap = sum(shared_bit_counts, least(a["n_hidden"], b["n_hidden"]))
    return (least(a["n_words"], b["n_words"]) >= min_overlap) & (
        max_overlap >= min_overlap
    )


def _encode_words_as_chars(lines: DataFrame) -> DataFrame:
    """Return ``node, content``, hashing each word to one of 2^20 characters for ``levenshtein``."""

    def to_surrogate_pair(code: Column) -> Column:
        return F.hex(code.cast("long").bitwiseAND(0x03FF03FF).bitwiseOR(0xD800DC00))

    hex_digits = array_join(transform("codes", to_surrogate_pair), "")
    content = decode(unhex(hex_digits), "UTF-16BE")
    return lines.select("node", evaluate_once(content).alias("content"))


def _are_similar(a: Column, b: Column, min_similarity: float) -> Column:
    # Every character is four bytes, so use the byte length to avoid scanning the string.
    max_words = shiftright(greatest(octet_length(a), octet_length(b)), 2)
    max_edits = max_edit_distance(max_words, min_similarity)
    chunk_size = least(ceil(max_words / _MIN_CHUNKS), lit(_ALIGNED_WORDS)).cast("int")

    def add_chunk_distance(acc: Column, start: Column) -> Column:
        return acc + levenshtein(
            *(substring(line, start, chunk_size) for line in (a, b))
        )

    # Summing per-chunk distances takes linear time and gives an upper bound on the edit distance.
    upper_bound = aggregate(
        sequence(lit(1), max_words, chunk_size), lit(0), add_chunk_distance
    )
    return (upper_bound <= max_edits) | (
        call_function("levenshtein", a, b, max_edits) >= 0
    )


def _find_lines_to_remove(
    occurrences: DataFrame, exact_duplicates: Snapshot, groups: Snapshot
) -> Snapshot:
    """Return ``doc, removed``: the line numbers of all but the first occurrence in each group."""
    position = struct("doc_id", "doc", "line_no")
    components = groups.df.union(exact_duplicates.df.select("node", "node")).groupBy(
        "node"
    )
    components = compact_snapshot(components.agg(F.min("component").alias("component")))
    duplicates = lookup_join(
        occurrences.select("node", position.alias("place")), components, ["node"]
    )
    first_occurrences = compact_snapshot(
        duplicates.groupBy("component").agg(F.min("place").alias("keeper"))
    )
    to_remove = lookup_join(duplicates, first_occurrences, ["component"]).where(
        col("place") != col("keeper")
    )
    return compact_snapshot(
        to_remove.groupBy("place.doc").agg(
            collect_set("place.line_no").alias("removed")
        )
    )


def _rewrite_docs(docs: DataFrame) -> DataFrame:
    retained_line_nos = array_except(
        sequence(lit(0), array_size("lines") - 1), "removed"
    )
    cleaned_text = array_join(
        transform(retained_line_nos, lambda line_no: get("lines", line_no)), "\n"
    )
    updates = {
        "text": when(col("removed").isNull(), col("row.text")).otherwise(cleaned_text),
        "n_lines": coalesce(array_size("lines"), lit(0)).cast("long"),
        "n_removed": coalesce(array_size("removed"), lit(0)).cast("long"),
    }
    row = reduce(
        lambda acc, name: acc.withField(name, updates[name]), updates, col("row")
    )
    lines = evaluate_once(split("row.text", "\n"))
    return docs.withColumn("lines", lines).select(inline_outer(array(row)))
