"""Remove exact and near-duplicate lines across a corpus, keeping the first occurrence.

Each normalised line gets a SimHash of its distinct words, made of 32-bit blocks. By the pigeonhole
principle, fingerprints whose Hamming distance is less than the number of blocks match on a whole
block, as do many that are further apart. Similar lines can still differ in far more bits, so each
line also gets character-based blocking keys. Lines that share a key of either kind form a candidate
block. Candidate pairs are verified by edit distance and become edges in a graph, and the first
occurrence in each connected component is kept.

Candidate pairs are never shuffled. Each line is sent to the tasks that process its blocks, and
pairs are generated locally. An oversized block is split into tiles, with one line (the leader)
replicated to every tile to connect them. A second pass compares only the lines outside the block's
largest component with the other tiles. This finds every edge that could change a component while
avoiding quadratic cost when a line has many variants.
"""

import functools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.line_keys import max_edit_distance, generate_blocking_keys
from quotelake.llm.line_links import spanning_links
from quotelake.llm.line_seats import (
    BLOCK_ENTRY_DTYPE,
    PACKED_ENTRIES_SCHEMA,
    pack_block_entries,
    build_cell_assignments,
)
from quotelake.llm.support.arrays import (
    GOLDEN_GAMMA,
    majority_bits,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)
from quotelake.llm.support.components import find_connected_components
from quotelake.llm.support.frames import (
    attach,
    compute_group_count,
    salted_join,
    select_keyed_texts,
    text_or_empty,
    unused_column_name,
)
from quotelake.llm.support.sieve import HashOccurrences, map_repeats
from quotelake.llm.support.tasks import Columns, map_chunks, map_groups
from quotelake.llm.support.tokens import (
    WORDS_WITHOUT_PUNCTUATION,
    Tokens,
    split_bytes,
    raw_bytes,
)
from quotelake.session import with_setting
from quotelake.workspace import Stage, scratch, stage

_BLOCK_BITS = 32
# Approximate number of character keys per line. Only used to size the buckets in `map_repeats`.
_CHARACTER_KEYS = 72
# Key generation scans the text hundreds of times, so each chunk should fit in the CPU cache.
_KEY_CHUNK_BYTES = 1 << 18
_CHARACTERS_PER_TASK = 8_000_000
_CLAIMS_PER_TASK = 1_500_000
# Shuffle text in waves of this fraction of all distinct lines, so only one wave is on disk at once.
_WAVE_SHARE = 0.7
_SMALLEST_WAVE = 64_000_000
_WORD_CHARACTER = r"[^\s\p{Punct}]"
_COMPACT_TABLES = "spark.sql.parquet.compression.codec", "zstd"


@dataclass(frozen=True)
class LineDedup:
    """Deduplicate lines by normalised edit distance.

    Lines are compared in lowercase, with ASCII punctuation and whitespace collapsed to single
    spaces. Two lines match if they share one of their `keys` and
    ``1 - edit_distance / max_length`` is at least `min_similarity`.

    Similar lines always share a key if they have at most 14 characters or differ only in the digits
    of a date or counter. Other similar lines share one with high probability, unless many small
    edits are spread throughout them. Each block is distributed to tasks in tiles of `tile_size`
    lines, which does not affect the result.
    """

    min_similarity: float = 0.8
    blocks: int = 16
    tile_size: int = 2048

    def __post_init__(self) -> None:
        if not 0 < self.min_similarity <= 1 or self.blocks not in range(2, 63, 2):
            raise ValueError(
                "the similarity must be in (0, 1], and blocks even and below 64"
            )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add ``n_lines``, ``n_removed`` and ``kept_text`` to every document.

        Text is split on line feeds. The first occurrence, ordered by ``doc_id`` (nulls last) and
        then line number, is kept verbatim. Lines with no words, such as blank lines and closing
        braces, are always kept.

        Null text is treated as empty and counts as one blank line. Duplicate rows count as one
        document and all get the same result. Ties between different texts with the same id are
        broken by a hash of the text.
        """
        spark = docs.sparkSession
        with scratch(spark) as store, with_setting(spark, *_COMPACT_TABLES):
            first_occurrences = stage(
                self._find_firsts(select_keyed_texts(docs), store)
            )
        joined, firsts_col = attach(docs, first_occurrences, "firsts")
        lines_col = unused_column_name(joined, "lines")
        kept_col = unused_column_name(joined, "kept")
        wordless = F.filter(
            F.sequence(F.lit(0), F.size(lines_col) - 1),
            lambda i: ~_has_word(F.col(lines_col)[i]),
        )
        num_removed = F.size(lines_col) - F.size(kept_col)
        deduped_text = F.array_join(
            F.transform(kept_col, lambda i: F.col(lines_col)[i]), "\n"
        )
        output_columns = {
            "n_lines": F.size(lines_col).cast("long"),
            "n_removed": num_removed.cast("long"),
            "kept_text": F.when(num_removed == 0, text_or_empty()).otherwise(
                deduped_text
            ),
        }
        return (
            joined.withColumn(lines_col, F.split(text_or_empty(), "\n"))
            .withColumn(
                kept_col,
                F.sort_array(F.concat(F.coalesce(firsts_col, F.array()), wordless)),
            )
            .withColumns(output_columns)
            .drop(lines_col, kept_col, firsts_col)
        )

    def fingerprints(self, words: Tokens) -> np.ndarray:
        """Compute each line's SimHash as a row of 64-bit integers, each holding two blocks."""
        words = self._without_stray_digits(words)
        pairs = np.sort(words.rows.view(np.uint64) << 32 | words.hashes >> 32)
        pairs = pairs[run_offsets(pairs)[:-1]]
        line_starts = np.arange(len(words.offsets), dtype=np.uint64) << 32
        sizes = np.diff(np.searchsorted(pairs, line_starts))
        hashes, parts = mix64(pairs & 0xFFFFFFFF), []
        for _ in range(self.blocks // 2):
            hashes *= GOLDEN_GAMMA
            hashes ^= hashes >> 29
            parts.append(majority_bits(hashes, sizes))
        return np.stack(parts, axis=1)

    def keys(self, words: Tokens, lines: pa.Array | None = None) -> HashOccurrences:
        """Return SimHash and character blocking keys for all lines with words, indexed by line.

        If the words are already joined, pass them as `lines` to avoid joining them again.
        """
        nonempty_rows = np.flatnonzero(words.sizes)
        block_prefixes = np.arange(self.blocks, dtype=np.uint64) << _BLOCK_BITS
        simhash_keys = block_prefixes | self.fingerprints(words)[nonempty_rows].view(
            np.uint32
        )
        lines = words.rejoin() if lines is None else lines
        parts = [
            (nonempty_rows, simhash_keys),
            *generate_blocking_keys(lines, self.min_similarity),
        ]
        counts = np.zeros(len(lines), np.int64)
        for rows, keys in parts:
            counts[rows] += keys.shape[1]
        offsets = sizes_to_offsets(counts)
        owners = np.repeat(np.arange(len(lines)), counts)
        values = np.empty(len(owners), np.uint64)
        write_offsets = offsets.copy()
        for rows, keys in parts:
            values[write_offsets[rows, None] + np.arange(keys.shape[1])] = keys
            write_offsets[rows] += keys.shape[1]
        return HashOccurrences(
            mix64(values), owners, np.arange(len(owners)) - offsets[owners]
        )

    def _without_stray_digits(self, words: Tokens) -> Tokens:
        """Replace digits with 0 in lines where digit changes alone stay within the edit limit."""
        data, word_offsets = raw_bytes(words.values)
        codes = np.frombuffer(data, np.uint8).copy()
        line_offsets = word_offsets[words.offsets]
        digit_positions = np.flatnonzero(codes - np.uint8(ord("0")) < 10)
        digit_counts = np.diff(np.searchsorted(digit_positions, line_offsets))
        has_few_digits = digit_counts <= np.diff(line_offsets) * (
            1 - self.min_similarity
        )
        codes[digit_positions[np.repeat(has_few_digits, digit_counts)]] = ord("0")
        return Tokens(split_bytes(codes.tobytes(), word_offsets), words.offsets)

    def _find_firsts(self, texts: DataFrame, store: Stage) -> DataFrame:
        """Collect the line numbers of first occurrences into a ``firsts`` array per document."""
        lines = store(_get_distinct_lines(texts))
        locations = lines.select("id", "place")
        components = self._connect(lines, store)
        members = components.union(
            components.select(F.col("group").alias("id"), "group").distinct()
        )
        first_locations = (
            locations.join(members, "id").groupBy("group").agg(F.min("place"))
        )
        return (
            locations.join(members, "id", "left_anti")
            .union(first_locations)
            .groupBy("place.rank", "place.digest")
            .agg(F.collect_list("place.number").alias("firsts"))
        )

    def _connect(self, lines: DataFrame, store: Stage) -> DataFrame:
        """Map each line ``id`` to its connected component, ``group``.

        Each component is labelled with its minimum id, which has no row of its own.
        """

        def compute_keys(chunk: pa.Array) -> HashOccurrences:
            values, owners, _ = self.keys(Tokens.split(chunk), chunk)
            return HashOccurrences(
                values, owners, pc.utf8_length(chunk).to_numpy()[owners]
            )

        num_lines, total_chars = lines.agg(F.count("*"), F.sum("length")).first()
        wave = max((total_chars or 0) * _WAVE_SHARE, _SMALLEST_WAVE)
        estimated_keys = num_lines * (self.blocks + _CHARACTER_KEYS)
        num_tasks = compute_group_count(lines, estimated_keys, _CLAIMS_PER_TASK)
        packed_entries = map_repeats(
            lines.selectExpr("id AS owner", "text"),
            compute_keys,
            estimated_keys,
            lambda keys: pack_block_entries(
                self._within_tiles(*self._members(keys)), num_tasks
            ),
            PACKED_ENTRIES_SCHEMA,
            _KEY_CHUNK_BYTES,
        )
        assignments = store(build_cell_assignments(packed_entries, num_tasks))
        oversized = assignments.select(
            F.explode("crowded").alias("block"), "id", "length"
        ).distinct()
        assignments = assignments.drop("crowded").selectExpr(
            "*", "id AS side", "id AS group"
        )
        components = find_connected_components(
            self._links(assignments, lines, wave, store), store
        )
        if oversized.isEmpty():
            return components
        assignments = store(
            _merge_cell_assignments(self._across_tiles(oversized, components, store))
        )
        return find_connected_components(
            self._links(assignments, lines, wave, store).union(components), store
        )

    def _members(self, shared_keys: HashOccurrences) -> Columns:
        """Return one row per line and shared block, with the block's size and leader.

        Blocks are split at length gaps that no similar pair can span. A block's id is a hash of its
        members, so it counts once regardless of how many keys they share.
        """
        order = np.lexsort(
            (shared_keys.owners, shared_keys.positions, shared_keys.values)
        )
        keys, ids, lengths = (column[order] for column in shared_keys)
        is_start, is_new = np.ones((2, len(keys)), bool)
        is_gap = np.diff(lengths) > max_edit_distance(lengths[1:], self.min_similarity)
        is_start[1:] = (keys[1:] != keys[:-1]) | is_gap
        is_new[1:] = is_start[1:] | (ids[1:] != ids[:-1])
        ids = ids[is_new]
        lengths = lengths[is_new]
        starts = np.flatnonzero(is_start[is_new])
        sizes = np.diff(starts, append=len(ids))
        hashes = mix64(ids.view(np.uint64) + GOLDEN_GAMMA)
        blocks = np.add.reduceat(hashes, starts).view(np.int64)
        leaders = ids[hashes == np.repeat(np.minimum.reduceat(hashes, starts), sizes)]
        columns = (
            *(np.repeat(column, sizes) for column in (blocks, sizes, leaders)),
            ids,
            lengths,
        )
        return [column[np.repeat(sizes > 1, sizes)] for column in columns]

    def _tiles(self, size_sql: str) -> Column:
        """Return the tile count as a power of two, so overlapping blocks are split consistently."""
        return F.expr(
            f"shiftleft(1L, int(greatest(ceil(log2({size_sql} / {self.tile_size})), 0)))"
        )

    def _within_tiles(
        self,
        blocks: np.ndarray,
        sizes: np.ndarray,
        leaders: np.ndarray,
        ids: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Assign each block member to its tile's cell, replicating the leader to every tile."""
        num_tiles = 1 << np.ceil(np.log2(sizes / self.tile_size)).clip(0).astype(
            np.int64
        )
        member_tiles = mix64(ids.view(np.uint64)).view(np.int64) & num_tiles - 1
        counts = np.where(ids == leaders, num_tiles, 1)
        tile_ids = concat_ranges(
            np.where(ids == leaders, 0, member_tiles), counts
        ).view(np.uint64)
        cells = mix64(
            np.repeat(mix64(leaders.view(np.uint64) + GOLDEN_GAMMA), counts) + tile_ids
        )
        columns = (np.repeat(x, counts) for x in (blocks, num_tiles > 1, lengths, ids))
        return np.rec.fromarrays([cells.view(np.int64), *columns], BLOCK_ENTRY_DTYPE)

    def _across_tiles(
        self, members: DataFrame, components: DataFrame, store: Stage
    ) -> DataFrame:
        """Pair each tile of lines outside a block's largest component with every other tile."""
        members = store(
            members.join(components, "id", "left").withColumn(
                "group", F.coalesce("group", "id")
            )
        )
        multi_component_blocks = (
            members.groupBy("block", "group")
            .count()
            .groupBy("block")
            .agg(
                F.max(F.struct("count", "group"))["group"].alias("largest"),
                F.sum("count").alias("size"),
                (F.sum("count") - F.max("count")).alias("outsiders"),
            )
            .filter("outsiders > 0")
        )
        is_outside = F.expr("group != largest")
        id_hash = F.xxhash64("id")
        num_outer = self._tiles("outsiders")
        num_inner = self._tiles("(size - outsiders)")
        # Tiles in the largest component have negative ids.
        tile = F.when(is_outside, F.pmod(id_hash, num_outer)).otherwise(
            -1 - F.pmod(id_hash, num_inner)
        )
        other_tiles = F.sequence(
            F.when(is_outside, -num_inner).otherwise(0), num_outer - 1
        )
        return (
            salted_join(members, multi_component_blocks, "block", F.col("id"), "inner")
            .select("*", tile.alias("tile"), F.explode(other_tiles).alias("other"))
            .selectExpr(
                "*",
                "xxhash64(largest, least(tile, other), greatest(tile, other)) AS cell",
                "IF(tile = other, id, tile) AS side",
            )
        )

    def _links(
        self, assignments: DataFrame, lines: DataFrame, wave: float, store: Stage
    ) -> DataFrame:
        """Return verified edges ``a, b`` between different sides of each block in each ``cell``.

        Shuffles about `wave` characters of text at a time.
        """
        total_chars = assignments.agg(F.sum("length")).first()[0] or 1
        num_waves = math.ceil(total_chars / wave)
        num_tasks = compute_group_count(
            assignments, total_chars / num_waves, _CHARACTERS_PER_TASK
        )
        compare = functools.partial(spanning_links, min_similarity=self.min_similarity)

        def find_wave_edges(index: int) -> DataFrame:
            task = (
                F.pmod("cell", F.lit(num_waves * num_tasks)) - index * num_tasks
            ).cast("int")
            batch = assignments.withColumn("task", task).filter(
                F.col("task").between(0, num_tasks - 1)
            )
            texts = batch.drop("cell").join(
                lines.select("id", "text").hint("merge"), "id"
            )
            return store(
                map_groups(texts, "task", num_tasks, compare, "a long, b long")
            )

        return functools.reduce(DataFrame.union, map(find_wave_edges, range(num_waves)))


def _has_word(line: Column) -> Column:
    """Check for a word character. Testing the first character usually avoids decoding the line."""
    return line.substr(1, 1).rlike(_WORD_CHARACTER) | line.rlike(_WORD_CHARACTER)


def _merge_cell_assignments(assignments: DataFrame) -> DataFrame:
    """Collect a line's ``blocks`` into one row per cell, so its text is shuffled once per cell."""
    blocks = F.collect_set(F.xxhash64("block", "cell")).alias("blocks")
    return assignments.groupBy("cell", "id", "side", "group", "length").agg(blocks)


def _get_distinct_lines(texts: DataFrame) -> DataFrame:
    """Return distinct non-empty normalised lines with an ``id``, ``length`` and first ``place``."""

    def split_lines(chunk: pa.RecordBatch) -> Columns:
        lines = Tokens.lines(chunk["text"])
        words = normalise(lines.values)
        nonempty = np.flatnonzero(words.sizes)
        rows = lines.rows[nonempty]
        normalised = Tokens(
            words.values, sizes_to_offsets(words.sizes[nonempty])
        ).rejoin()
        locations = (
            chunk["rank"].take(rows),
            chunk["digest"].take(rows),
            nonempty - lines.offsets[rows],
        )
        return *locations, pc.utf8_length(normalised), normalised

    valid_df = texts.withColumn("text", F.make_valid_utf8("text"))
    # `map_repeats` uses delta encoding, so sorted lengths add almost nothing to the shuffle size.
    sort_key = F.expr("shiftleft(bigint(length), 32) + hash(text) AS position")
    return (
        map_chunks(
            valid_df,
            split_lines,
            "rank long, digest long, number int, length int, text string",
        )
        .groupBy(sort_key, "length", "text")
        .agg(F.min(F.struct("rank", "digest", "number")).alias("place"))
        .sortWithinPartitions("position")
        .select(F.monotonically_increasing_id().alias("id"), "length", "place", "text")
    )


def normalise(lines: pa.Array) -> Tokens:
    """Tokenise each line into lowercase words, dropping ASCII punctuation."""
    return Tokens.split(
        pc.utf8_lower(lines.view(pa.large_string())), WORDS_WITHOUT_PUNCTUATION
    )
