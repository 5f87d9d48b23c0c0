"""Linking near copies: a size-aware join of word shingle sets by Jaccard similarity.

Identical sets are merged first. What remains is joined in two ways, by size.

*Small sets* can only be similar if one is the other plus a single shingle. Each set lists
its subsets with one shingle left out, and a subset that equals another set is a link.
Allowing for two shingles would take a number of subsets that grows with the square of the
size, more than comparing the sets costs; that sets the boundary.

*Large sets* are dealt into blocks of shingles, more blocks than two similar sets can differ
in, so two of them agree and each similar pair meets in the inverted list of a block. Should
those blocks be empty, the sets are dealt anew. Texts that merely quote the same passage meet
too, but in fewer blocks than similar sets must share, so they are dropped. Sets that
still meet, directly or through others, form a family. Within a family, inverted lists of single shingles are scanned to count the
overlap of each set with all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_analytics.llm.components import connected_components
from audience_analytics.llm.storage import stored
from audience_analytics.llm.text import filled, slices

# Sets of a family that one task compares with each other, or with as many more.
BLOCK_SETS = 1000

# Blocks of more sets than this are common. In the lists of all others, every pair is counted.
COUNTED_SETS = 32

# Sets of up to so many shingles are dealt into blocks again, up to so many times, while blocks
# stay empty. For larger sets the shared shingles practically always fill a block that agrees.
REDEALT_SIZE = 64
DEALS = 8


class WordHashes(dict):
    """64-bit hashes of words, worked out once for each word that is remembered."""

    most = 300_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_word_hashes = WordHashes()


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words, A-Z in lower case.

    A text with fewer words has one shingle of all its words, a text without words none.
    """
    found = text.encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.array([_word_hashes[word] for word in found], np.uint64)
    run = min(words, len(found))
    total = np.full(len(found) - run + 1, run, np.uint64)
    for place in range(run):
        total = _mixed(total + hashes[place : len(hashes) - run + 1 + place])
    return np.unique(total)


@dataclass(frozen=True)
class Similarity:
    """Sizes and blocks that follow from a least Jaccard similarity below 1."""

    least: Fraction

    def linked(self, overlap: np.ndarray, size: np.ndarray, other: np.ndarray) -> np.ndarray:
        return overlap * self.least.denominator >= (size + other - overlap) * self.least.numerator

    @property
    def small(self) -> int:
        """Largest size of a set whose similar sets all differ from it by one shingle."""
        # Similar sets that differ by two have a union of at least this size, and share all but two of it.
        union = ceil(2 / (1 - self.least))
        return union - 3

    def levels(self, size: int) -> list[tuple[int, int]]:
        """The two levels, with their numbers of blocks, at which a large set meets others.

        Sizes fall into levels so wide that similar sets are in the same or in neighbouring
        ones. A set takes part in its own level and in the next.
        """
        first, level = self.small + 1, 0
        while (following := int(first / self.least) + 1) <= size:
            first, level = following, level + 1
        result = []
        for number in (level, level + 1):
            following = int(first / self.least) + 1
            differing = int((1 - self.least) / (1 + self.least) * 2 * (following - 1))
            result.append((number, differing + 2))
            first = following
        return result

    def block_keys(self, hashes: np.ndarray) -> np.ndarray:
        """A key for the content of each non-empty block of a large set, at both levels.

        At least two blocks agree in similar sets. If sets agree in empty blocks only, both
        have two of those, and both are dealt again. Keys are odd at odd levels.
        """
        return self.dealt(hashes)[0]

    def dealt(self, hashes: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """The block keys, the set's own level, and how many blocks the first deal fills at the even and the odd level."""
        keys, counts = [], [self.levels(len(hashes))[0][0], 0, 0]
        for level, blocks in self.levels(len(hashes)):
            for deal in range(DEALS if len(hashes) <= REDEALT_SIZE else 1):
                block = (_mixed(hashes + np.uint64(deal)) % np.uint64(blocks)).astype(np.int64)
                order = np.argsort(block, kind="stable")
                starts = np.flatnonzero(np.diff(block[order], prepend=-1))
                content = np.add.reduceat(hashes[order], starts)
                place = block[order][starts] + level * 1_000_003 + deal * 1_000_000_007 + 1
                key = _mixed(content + _mixed(place.astype(np.uint64)))
                keys.append(key >> np.uint64(1) << np.uint64(1) | np.uint64(level % 2))
                if deal == 0:
                    counts[1 + level % 2] = len(starts)
                if blocks - len(starts) < 2:
                    break
        return np.concatenate(keys), counts

    def needs_common(self, odd: Column) -> Column:
        """Whether a set has so many common blocks at a level that all it shares with a similar set may be common.

        Each shingle that only one of two sets has changes one block, so all other filled blocks
        agree. At its own level a set meets smaller ones, above it also larger ones.
        """
        more = self.least.denominator - self.least.numerator
        smaller = F.floor(2 * F.col("size") * more / (self.least.denominator + self.least.numerator))
        differing = F.when(odd == F.col("level") % 2, smaller).otherwise(F.floor(F.col("size") * more / self.least.numerator))
        return F.col("common")[odd] >= F.col("filled")[odd] - differing

    def may_link(self, shared: Column, odd: Column, one: str, other: str) -> Column:
        """Whether two large sets that share so many blocks, common ones aside, can be similar.

        They are judged at the level above the lower of theirs, where both have blocks.
        """
        sizes = [F.col(f"{name}.size") for name in (one, other)]
        near = F.least(*sizes) * self.least.denominator >= F.greatest(*sizes) * self.least.numerator
        level = F.least(f"{one}.level", f"{other}.level") + 1
        differing = F.floor((sizes[0] + sizes[1]) * (self.least.denominator - self.least.numerator) / (self.least.denominator + self.least.numerator))
        filled, common = ([F.col(f"{name}.{trait}")[odd] for name in (one, other)] for trait in ("filled", "common"))
        return near & (odd == level % 2) & (shared + F.least(*common) >= F.greatest(*filled) - differing)


def _signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def set_key(hashes: np.ndarray) -> int:
    """A 64-bit key of a set: the sum of its hashes, so that leaving one out is a subtraction."""
    return int(_signed(np.add.reduce(hashes, dtype=np.uint64, keepdims=True))[0])


def _describe(docs: DataFrame, similarity: Similarity, words: int) -> DataFrame:
    """Size, key, subset keys and block keys of each document's shingle set.

    Of large sets also the level, and the numbers of blocks filled at the even and the odd level.
    """
    names = ["id", "n_shingles", "set_key", "subsets", "blocks", "level", "even_blocks", "odd_blocks"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, 8 << 20):
                sizes, keys, subsets, blocks, filled = [], [], [], [], []
                for text in rows.column(1).to_pylist():
                    hashes = shingles(text, words)
                    sizes.append(len(hashes))
                    keys.append(set_key(hashes) if len(hashes) else None)
                    small = 1 < len(hashes) <= similarity.small + 1
                    subsets.append(_signed(np.add.reduce(hashes) - hashes) if small else None)
                    found, counts = similarity.dealt(hashes) if len(hashes) > similarity.small else (None, [None] * 3)
                    blocks.append(None if found is None else _signed(found))
                    filled.append(counts)
                longs = pa.list_(pa.int64())
                columns = [pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(subsets, longs), pa.array(blocks, longs)]
                columns += [pa.array([counts[k] for counts in filled], pa.int64()) for k in range(3)]
                yield pa.record_batch([rows.column(0), *columns], names)

    kind = docs.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_shingles long, set_key long, subsets array<long>, blocks array<long>, level long, even_blocks long, odd_blocks long"
    return docs.mapInArrow(describe, schema)


def _repeated(lists: DataFrame) -> DataFrame:
    """The (set_key, block) rows of blocks that several sets have, with the number of these sets."""
    # Few blocks repeat, so merging them before the shuffle would cost more than it saves. Both
    # uses of the lists read the same shuffled rows, for which they need the same columns and filters.
    lists = lists.repartition("block")
    members = F.count(F.lit(1)).alias("members")
    shared = lists.groupBy("block").agg(F.min("set_key").alias("first"), F.max("set_key").alias("last"), members).where("first < last")
    return lists.join(shared.hint("shuffle_hash"), "block").select("block", "set_key", "members")


def _meetings(met: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Pairs (a, b) of large sets that connect all similar ones, from the rows of repeated blocks.

    Pairs are counted in the lists of all blocks but the common ones, and dropped if similar sets
    would share more. Sets that may share nothing but common blocks meet the first such set of each.
    """
    odd = F.pmod("block", F.lit(2)).cast("int")
    common = met.where(F.col("members") > COUNTED_SETS).select("set_key", "block", odd.alias("odd"))
    times = common.groupBy("set_key").agg(F.array(F.count_if(F.col("odd") == 0), F.count_if(F.col("odd") == 1)).alias("common"))
    traits = sets.where("level IS NOT NULL").join(times, "set_key", "left").select(
        "set_key", "size", "level", F.array("even_blocks", "odd_blocks").alias("filled"), F.coalesce("common", F.array(F.lit(0), F.lit(0)).cast("array<long>")).alias("common")
    )
    traits = stored(traits, "set-traits")

    short = met.where(F.col("members") <= COUNTED_SETS).groupBy("block").agg(F.collect_list("set_key").alias("keys"))
    pairs = short.select("block", "keys", F.explode("keys").alias("a")).select("block", "a", F.explode("keys").alias("b")).where("a < b")
    counted = pairs.groupBy("a", "b", odd.alias("odd")).agg(F.count(F.lit(1)).alias("shared"))
    both = counted.join(traits.alias("one"), F.col("a") == F.col("one.set_key")).join(traits.alias("other"), F.col("b") == F.col("other.set_key"))
    likely = both.where(similarity.may_link(F.col("shared"), F.col("odd"), "one", "other")).select("a", "b")

    left = common.join(traits, "set_key").where(similarity.needs_common(F.col("odd"))).select("block", "set_key")
    firsts = left.groupBy("block").agg(F.min("set_key").alias("a"))
    return likely.unionByName(left.join(firsts, "block").where("set_key > a").select("a", F.col("set_key").alias("b"))).distinct()


def overlapping(left: list[np.ndarray], right: list[np.ndarray], similarity: Similarity) -> Iterator[tuple[int, np.ndarray]]:
    """For each set on the left the similar sets on the right, by scanning inverted lists."""
    sizes = np.array([len(hashes) for hashes in right])
    tokens = np.concatenate(right)
    order = np.argsort(tokens, kind="stable")
    owners, tokens = np.repeat(np.arange(len(right)), sizes)[order], tokens[order]
    for position, hashes in enumerate(left):
        first, last = np.searchsorted(tokens, hashes, "left"), np.searchsorted(tokens, hashes, "right")
        lengths = last - first
        places = np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        overlap = np.bincount(owners[places], minlength=len(right))
        yield position, np.flatnonzero(similarity.linked(overlap, len(hashes), sizes) & (overlap > 0))


def _compared(group: pa.Table, words: int, similarity: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a group's sets, and the smallest key that each can reach through links.

    Rows marked ``asked`` are compared with all rows. ``known`` names what is linked already.
    """
    # Rows arrive in any order. In a fixed one, a task that runs again finds the same links.
    keys, asked = group["set_key"].to_numpy(), group["asked"].to_numpy()
    order = np.lexsort((~asked, keys))
    order = order[np.concatenate([[True], np.diff(keys[order]) != 0])]
    keys, joined, asked = keys[order], group["known"].to_numpy()[order], np.flatnonzero(asked[order])
    sets = [shingles(text.as_py(), words) for text in group["text"].take(order)]
    for position, similar in overlapping([sets[k] for k in asked], sets, similarity):
        me = asked[position]
        for label in np.unique(joined[similar]):
            if label != joined[me]:
                low, high = sorted((label, joined[me]))
                joined[joined == high] = low
    return keys, joined


def _family_links(texts: DataFrame, members: DataFrame, similarity: Similarity, words: int) -> DataFrame:
    """Links that join the sets of each family as far as they are similar, about one for each set.

    A family is dealt into parts of ``BLOCK_SETS``, and its first set joins every part. Sets
    that a part links to that one are settled. Only the others are compared with the rest of
    the family, so near copies of one text cost no more than their number.
    """
    sizes = members.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("parts"))
    # Texts come last: rows that were gathered by family would keep all its parts in one task.
    members = stored(texts.join(members.join(sizes, "family"), "id").drop("id"), "family-texts")
    own = F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int")
    first = F.col("set_key") == F.col("family")
    parts = F.when(first, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(own))
    dealt = members.select(
        "family", "parts", "set_key", F.explode(parts).alias("part"), "text", F.lit(True).alias("asked"), F.col("set_key").alias("known")
    )

    def within(group: pa.Table) -> pa.Table:
        keys, joined = _compared(group, words, similarity)
        family, parts = (group[name][0].as_py() for name in ("family", "parts"))
        settled = joined == joined[keys == family] if (keys == family).any() else np.zeros(len(keys), bool)
        columns = {"family": [family] * len(keys), "parts": [parts] * len(keys), "set_key": keys, "known": joined, "settled": settled}
        return pa.table({name: pa.array(values) for name, values in columns.items()})

    schema = "family long, parts long, set_key long, known long, settled boolean"
    found = stored(dealt.groupBy("family", "part").applyInArrow(within, schema), "family-links")
    links = found.where("known <> set_key").select(F.col("known").alias("a"), F.col("set_key").alias("b"))

    # What is left in families of several parts meets the whole family, a block at a time.
    open_sets = found.where("parts > 1 AND NOT settled")
    blocks = open_sets.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("blocks"))
    everyone = found.where("parts > 1").join(blocks, "family").dropDuplicates(["set_key"]).join(members.select("set_key", "text"), "set_key")
    block = F.pmod(F.xxhash64("set_key", F.lit(1)), F.col("blocks")).cast("int")
    each_block, each_part = F.sequence(F.lit(0), F.col("blocks") - 1), F.sequence(F.lit(0), F.col("parts") - 1)
    columns = ["family", "set_key", "known", "text"]
    asking = everyone.where(~F.col("settled")).select(*columns, F.lit(True).alias("asked"), block.alias("block"), F.explode(each_part).alias("part"))
    answering = everyone.select(*columns, F.lit(False).alias("asked"), own.alias("part"), F.explode(each_block).alias("block"))

    def across(group: pa.Table) -> pa.Table:
        keys, joined = _compared(group, words, similarity)
        known = dict(zip(group["set_key"].to_pylist(), group["known"].to_pylist()))
        before = np.array([known[key] for key in keys.tolist()], np.int64)
        pairs = np.unique(np.stack([joined, before])[:, joined != before], axis=1)
        return pa.table({"a": pa.array(pairs[0]), "b": pa.array(pairs[1])})

    rest = asking.unionByName(answering).groupBy("family", "block", "part").applyInArrow(across, "a long, b long")
    return links.unionByName(rest)


def link_near_copies(
    docs: DataFrame, similarity: float | str = "0.9", words: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    Two documents are linked when the Jaccard similarity of their sets of distinct
    ``words``-word shingles is at least ``similarity`` (from 0.5, below 1). Returns ``<id_col>``,
    ``n_shingles`` and ``component_id``, the smallest ID that is reachable by links.

    Null, empty and blank texts have no shingles and are linked with nothing. Repeated rows
    are linked with each other like any equal texts; IDs are taken to be unique and not null.
    Other columns are ignored, an empty table gives an empty result. Shingles and sets are
    told apart by 64-bit hashes.
    """
    share = Similarity(Fraction(str(similarity)))
    if not Fraction(1, 2) <= share.least < 1:
        raise ValueError("similarity must be at least 0.5 and below 1")
    texts = docs.select(F.col(id_col).alias("id"), filled(F.col(text_col)).alias("text"))
    described = stored(_describe(texts, share, words), "shingle-sets")
    # Copies merge within each task before the shuffle.
    traits = [F.max(name).alias(name) for name in ("level", "even_blocks", "odd_blocks")]
    sets = described.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("id").alias("first_id"), F.max("n_shingles").alias("size"), *traits
    )
    sets = stored(sets, "distinct-sets")

    rows = described.join(sets.select(F.col("first_id").alias("id")), "id", "left_semi")
    subsets = rows.select(F.col("set_key").alias("b"), F.col("n_shingles").alias("larger"), F.explode("subsets").alias("a"))
    large_enough = F.lit(share.least.denominator) * (F.col("larger") - 1) >= F.lit(share.least.numerator) * F.col("larger")
    small_links = subsets.where(large_enough).join(sets.select(F.col("set_key").alias("a")), "a", "left_semi").select("a", "b")

    lists = rows.where("set_key IS NOT NULL").select("set_key", F.explode("blocks").alias("block"))
    met = _repeated(lists).persist(StorageLevel.DISK_ONLY)
    families = connected_components(_meetings(met, sets, share))
    met.unpersist()
    members = families.join(sets, F.col("node") == F.col("set_key")).select("set_key", F.col("component").alias("family"), F.col("first_id").alias("id"))
    large_links = _family_links(texts, members, share, words)

    joined = connected_components(small_links.unionByName(large_links))
    labelled = sets.join(joined, F.col("set_key") == F.col("node"), "left").select(
        "set_key", "first_id", F.coalesce("component", "set_key").alias("component")
    )
    firsts = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_set = labelled.join(firsts, "component").select(F.col("set_key").alias("key"), "component_id")
    return described.join(by_set, F.col("set_key") == F.col("key"), "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
