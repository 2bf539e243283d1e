"""Documents whose sets of word n-grams are nearly the same, by a join of parity sketches.

The Jaccard similarity of two sets bounds how many elements they may differ in,
given their sizes.  A document's sketch has more 64-bit words than that bound for
its band of sizes, and the hash of each n-gram is XORed into one of them.  The
words in which two sketches differ are thus at most as many as the elements in
which the sets differ, so at least one word must be equal.  Joining on single
words finds every similar pair; the full sets then decide.

Each band has some spare words.  A document may therefore leave out the empty
words of its sketch, which would bring many strangers together, unless they are
more than the spare ones.  The spare words also mean that similar documents
agree in several words.  Documents that share fewer with all others together are
out before any text is compared, and each of the rest may leave out its most
common words, one fewer than it must share: the rarest word that a similar pair
has in common always stays.

Equal sets are one node.  Within a group of nodes that share a word only links
to a few centres are checked first; what they connect needs no further
comparison, and only pairs across different components are then checked one by
one.  In large groups these are compared by short sketches, in blocks, and only
pairs whose sketches differ little enough leave the task.  Similar texts meet in
many groups, so a group leaves a pair out when the texts are seen to share a
group with a smaller key, which reports it.

These links are enough to find the components, but they are not all.  As no link
leaves a component, the links of each node are counted by comparing the full
sets within each component, in blocks that return counts and no pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.storage import stored
from ledgerflow.llm.text_arrays import LOWER, Texts, mix, run_hashes, text_slices, window_hashes
from ledgerflow.llm.repetition import repeats


#: Groups of more nodes are compared within tasks, in blocks of about ``BLOCK`` nodes.
SMALL_GROUP, BLOCK = 32, 6000
#: Links are counted in blocks of about so many nodes, or of so many n-grams if these are fewer nodes.
COUNTED, COUNTED_SHINGLES = 2000, 1 << 20
#: 64-bit words of the short sketch.
SHORT_WORDS = 16
#: Keys that a node carries into each block, to tell which of its pairs another block reports.
CARRIED = 16


@dataclass(frozen=True)
class Similarity:
    """Sets of ``shingle_words``-word n-grams that share at least ``percent`` % of their union."""

    shingle_words: int = 5
    percent: int = 80

    @property
    def slices(self) -> int:
        """Parts in which the join keys are matched one after another; looser similarity needs more keys, so more disk at a time."""
        return 1 if self.percent >= 85 else 4

    def edges(self, largest: int) -> np.ndarray:
        """Sizes at which the bands start, well past ``largest``; similar sets are in the same or in neighbouring bands."""
        edges = [1]
        while edges[-1] <= 4 * largest:
            edges.append(max(edges[-1] + 1, -(-edges[-1] * (125 if self.percent >= 85 else 150) // 100)))
        return np.array(edges, dtype=np.int64)

    def differences(self, size: np.ndarray) -> np.ndarray:
        """The most elements in which two similar sets of at most ``size`` elements differ."""
        return 2 * size * (100 - self.percent) // (100 + self.percent)


def _row_shingles(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashes of the distinct n-grams of every text, in the order of the rows.

    A text with fewer words is one n-gram of all of them.
    """
    words = texts.words
    hashes = run_hashes(LOWER[texts.data], words.starts, words.ends)
    at, found = window_hashes(hashes, words.row, size)
    row = words.row[at]
    count = np.bincount(words.row, minlength=texts.rows)
    for n in range(1, size):
        short, keys = window_hashes(hashes, words.row, n)
        whole = count[words.row[short]] == n
        row, found = np.concatenate([row, words.row[short][whole]]), np.concatenate([found, mix(keys[whole] + np.uint64(n))])
    salt = mix(np.arange(1, texts.rows + 1, dtype=np.uint64))
    _, later = repeats(found ^ salt[row])
    row, found = row[~later], found[~later]
    order = np.argsort(row, kind="stable")
    return row[order], found[order]


def _sketch_keys(row: np.ndarray, shingles: np.ndarray, size: np.ndarray, similar: Similarity) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join keys, one for each word of a row's sketches for its own band and perhaps the next.

    Returns the row of each key, the keys, and how many keys each row shares at
    least with any similar one.
    """
    needed = np.full(len(size), np.iinfo(np.int32).max, dtype=np.int64)
    edges = similar.edges(int(size.max(initial=1)))
    own = np.searchsorted(edges, size, side="right") - 1
    rows_out, keys_out = [], []
    for band, takes_part in ((own, size > 0), (own + 1, (size > 0) & (100 * size >= similar.percent * edges[own + 1]))):
        bound = similar.differences(edges[band + 1] - 1)
        takes_part = takes_part & (bound > 0)  # sets that may not differ at all are equal, and already one node
        spare = bound // 4 + 1
        n_words = np.where(takes_part, bound + 1 + spare, 0)
        first = np.concatenate([[0], np.cumsum(n_words)])
        used = takes_part[row]
        r, h = row[used], shingles[used]
        word = first[r] + ((h >> np.uint64(32)) * n_words[r].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        bits = np.zeros(first[-1], dtype=np.uint64)
        np.bitwise_xor.at(bits, word, h)
        empty = bits == 0
        owner = np.repeat(np.arange(len(size)), n_words)
        keeps_empty = np.bincount(owner[empty], minlength=len(size)) > spare
        sent = ~empty | keeps_empty[owner]
        # a similar set may leave out as many empty words as there are spare ones
        shares = np.bincount(owner[sent], minlength=len(size)) - bound - np.where(keeps_empty, spare, 0)
        needed = np.where(takes_part, np.minimum(needed, shares), needed)
        place = (np.arange(first[-1]) - first[owner]).astype(np.uint64) + (band[owner].astype(np.uint64) << np.uint64(32))
        rows_out.append(owner[sent])
        keys_out.append(mix(bits[sent] ^ mix(place[sent] + np.uint64(1))))
    return np.concatenate(rows_out), np.concatenate(keys_out), needed


def _per_row(values: np.ndarray, row: np.ndarray, n_rows: int) -> pa.ListArray:
    """Values grouped by row as a list column."""
    order = np.argsort(row, kind="stable")
    ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=n_rows))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values[order].view(np.int64)))


def _each_batch(docs: DataFrame, similar: Similarity, last: str, describe: Callable) -> DataFrame:
    """``doc_id, n_shingles, node`` of every text, and what ``describe`` makes of its n-grams."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, max_bytes=1 << 20):
                texts = Texts(rows.column("text"))
                row, shingles = _row_shingles(texts, similar.shingle_words)
                size = np.bincount(row, minlength=texts.rows)
                ends = np.concatenate([[0], np.cumsum(size)])
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)])
                node = mix(total[ends[1:]] - total[ends[:-1]] + size.astype(np.uint64)).view(np.int64)
                found = {"doc_id": rows.column("doc_id"), "n_shingles": pa.array(size, pa.int64()), "node": pa.array(node)}
                yield pa.RecordBatch.from_pydict(found | describe(row, shingles, size))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sketch, f"doc_id long, n_shingles long, node long, {last}")


def sketch_documents(docs: DataFrame, similar: Similarity, part: int | None = None) -> DataFrame:
    """``doc_id, n_shingles, node, needed, keys``: the join keys of every text and how many it shares with a similar one.

    ``node`` names the set of n-grams: equal sets have equal nodes.  ``keys`` has
    those of one of the ``similar.slices`` parts, or none.
    """

    def describe(row: np.ndarray, shingles: np.ndarray, size: np.ndarray) -> dict[str, pa.Array]:
        owner, keys, needed = _sketch_keys(row, shingles, size, similar)
        own = keys % np.uint64(similar.slices) == part if part is not None else slice(0)
        owner, keys = owner[own], keys[own]
        return {"needed": pa.array(needed), "keys": _per_row(keys, owner, len(size))}

    return _each_batch(docs, similar, "needed long, keys array<long>", describe)


def shingle_sets(docs: DataFrame, similar: Similarity) -> DataFrame:
    """``doc_id, n_shingles, node, shingles, short``: the hashes of each text's distinct n-grams, and a short sketch of them."""

    def describe(row: np.ndarray, shingles: np.ndarray, size: np.ndarray) -> dict[str, pa.Array]:
        bits = np.zeros(len(size) * SHORT_WORDS, dtype=np.uint64)
        word = (shingles >> np.uint64(32)).astype(np.int64) % SHORT_WORDS
        np.bitwise_xor.at(bits, row * SHORT_WORDS + word, np.uint64(1) << (shingles & np.uint64(63)))
        short = [r.tobytes() for r in bits.reshape(-1, SHORT_WORDS)]
        return {"shingles": _per_row(shingles, row, len(size)), "short": pa.array(short, pa.binary())}

    return _each_batch(docs, similar, "shingles array<long>, short binary", describe)


def _in_groups(keys: DataFrame) -> DataFrame:
    """``key, node, size`` of the keys that several nodes have; ``size`` counts the rows of ``keys`` with the key.

    Equal texts bring the same keys again and again, so they are counted before the rows of a key meet.
    """
    group = Window.partitionBy("key")
    return (keys.groupBy("key", "node").agg(F.count("*").alias("n"))
            .withColumn("first", F.min("node").over(group)).withColumn("last", F.max("node").over(group))
            .withColumn("size", F.sum("n").over(group)).filter("first <> last").select("key", "node", "size"))


def _verified(pairs: DataFrame, sets: DataFrame, similar: Similarity) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("_left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("_right"))
    small, large = F.least(F.size("_left"), F.size("_right")), F.greatest(F.size("_left"), F.size("_right"))
    common = F.size(F.array_intersect("_left", "_right"))
    return (pairs.join(left, "a").join(right, "b").filter(100 * small >= similar.percent * large)
            .filter(100 * common >= similar.percent * (F.size("_left") + F.size("_right") - common)).select("a", "b").distinct())


def _common(shingles: np.ndarray, size: np.ndarray) -> np.ndarray:
    """How many elements each two sets have in common; ``shingles`` has the sets one after another."""
    n = len(size)
    row = np.repeat(np.arange(n), size)
    element, times = np.unique(shingles, return_inverse=True, return_counts=True)[1:]
    frequent = 2 * times > n
    dense = np.zeros((n, np.count_nonzero(frequent)), dtype=np.float32)
    often = frequent[element]
    dense[row[often], (np.cumsum(frequent) - 1)[element[often]]] = 1
    common = dense @ dense.T
    rare = ~often & (times[element] > 1)
    row, element = row[rare], element[rare]
    ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=n))])
    marked = np.zeros(len(times), dtype=bool)
    for k in range(n):
        own = element[ends[k]: ends[k + 1]]
        marked[own] = True
        common[k] += np.bincount(row[marked[element]], minlength=n)
        marked[own] = False
    return common


def _link_counts(component: DataFrame, sets: DataFrame, similar: Similarity) -> DataFrame:
    """``node, n_links``: how many other nodes are similar to each node that has a link."""
    placed = component.join(sets.select("node", "n_shingles", "shingles"), "node")
    blocks = F.ceil(F.greatest(F.count("*") / COUNTED, F.sum("n_shingles") / COUNTED_SHINGLES)).cast("int")
    large = placed.groupBy("component").agg(blocks.alias("blocks")).filter("blocks > 1")
    split = (placed.join(F.broadcast(large), "component", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "shingles"))

    def count(block: pa.Table) -> pa.Table:
        node, first = np.unique(block.column("node").to_numpy(), return_index=True)
        block = block.take(pa.array(first)).combine_chunks()
        own, shingles = block.column("own").to_numpy(), block.column("shingles").combine_chunks()
        size = shingles.value_lengths().to_numpy()
        common = _common(shingles.flatten().to_numpy(), size)
        linked = 100 * common >= similar.percent * (size[:, None] + size[None] - common)
        if block.column("low")[0].as_py() < block.column("high")[0].as_py():
            linked &= own[:, None] != own[None]
        else:
            np.fill_diagonal(linked, False)
        return pa.table({"node": node, "n": linked.sum(axis=1)})

    counts = split.groupBy("component", "low", "high").applyInArrow(count, "node long, n long")
    return counts.groupBy("node").agg(F.sum("n").alias("n_links"))


def near_duplicates(docs: DataFrame, similar: Similarity = Similarity(), count_links: bool = True) -> DataFrame:
    """``doc_id, n_shingles, component_id`` and, with ``count_links``, ``n_links`` for every row.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    between similar documents, the own one included.  ``n_links`` is the
    number of different sets that are similar to the document's own; documents with
    equal sets count as one.  A NULL or empty text, or one without words, has no
    n-grams and is linked with nothing.
    """
    members = stored(sketch_documents(docs, similar).drop("keys"), "members")
    # the keys are made anew for each part, as all of them together would take more disk than the texts
    parts = [sketch_documents(docs, similar, k).select("node", F.explode("keys").alias("key")) for k in range(similar.slices)]
    in_groups = reduce(DataFrame.unionByName, [stored(_in_groups(keys), "shared-words") for keys in parts])
    agreeing = in_groups.groupBy("node").agg(F.count("*").alias("n"))
    asked = stored(members.join(agreeing, "node").filter("n >= needed")
                   .groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("needed").alias("needed")), "asked")
    most_common = Window.partitionBy("node").orderBy(F.desc("size"), "key")
    shared = stored(in_groups.join(asked.select("node", "needed"), "node").withColumn("place", F.row_number().over(most_common))
                    .filter("place >= needed").select("key", "node"), "rarer-words")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(asked.select("doc_id"), "doc_id", "left_semi")
    sets = stored(shingle_sets(texts, similar).select("node", "n_shingles", "shingles", "short"), "shingle-sets")

    links = tested = component = None
    for centre in (F.min, F.max, None):
        pairs = _pairs_with_centre(shared, component, centre) if centre else _other_pairs(shared, component, sets, similar)
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = stored(pairs, "pairs")
        found = stored(_verified(pairs, sets, similar), "similar-pairs")
        tested = pairs if tested is None else tested.unionByName(pairs)
        links = found if links is None else links.unionByName(found)
        component = stored(connected_components(links), "components")

    labelled = members.join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
    filled = labelled.filter("n_shingles > 0")
    smallest = filled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = (filled.join(smallest, "component").select("doc_id", "n_shingles", "component_id", "node")
             .unionByName(members.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), "node")))
    if not count_links:
        return found.drop("node")
    counts = stored(_link_counts(component, sets, similar), "link-counts")
    return found.join(counts, "node", "left").select("doc_id", "n_shingles", "component_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))


def _placed(shared: DataFrame, component: DataFrame | None) -> DataFrame:
    if component is None:
        return shared.withColumn("component", F.col("node"))
    return shared.join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _pairs_with_centre(shared: DataFrame, component: DataFrame | None, centre: Callable[[str], Column]) -> DataFrame:
    """Distinct pairs ``a < b`` of a group's central node, the smallest or largest, with one node of each other component."""
    one_each = _placed(shared, component).groupBy("key", "component").agg(centre("node").alias("node"))
    return (one_each.withColumn("centre", centre("node").over(Window.partitionBy("key"))).filter("centre <> node")
            .select(F.least("centre", "node").alias("a"), F.greatest("centre", "node").alias("b")).distinct())


def _share_smaller(keys: np.ndarray, i: np.ndarray, j: np.ndarray, key: int) -> np.ndarray:
    """Whether rows ``i`` and ``j`` of ``keys`` have a value below ``key`` in common, for each pair."""
    shared = np.zeros(len(i), dtype=bool)
    for at in range(0, len(i), 1 << 16):
        left, right = keys[i[at:at + (1 << 16)]], keys[j[at:at + (1 << 16)]]
        for k in range(keys.shape[1]):
            shared[at:at + (1 << 16)] |= (left[:, k] < key) & (left[:, k, None] == right).any(axis=1)
    return shared


def _other_pairs(shared: DataFrame, component: DataFrame, sets: DataFrame, similar: Similarity) -> DataFrame:
    """Distinct pairs ``a < b`` of nodes that share a key, are in different components and may be similar."""
    placed = _placed(shared, component)
    groups = (placed.groupBy("key").agg(F.count("*").alias("size"), F.min("component").alias("first"), F.max("component").alias("last"))
              .filter("first <> last").select("key", "size"))
    split = stored(placed.join(groups, "key"), "open-groups")
    few = split.filter(F.col("size") <= SMALL_GROUP)
    left = few.select("key", F.col("node").alias("a"), F.col("component").alias("_a"))
    right = few.select("key", F.col("node").alias("b"), F.col("component").alias("_b"))
    pairs = left.join(right, "key").filter("a < b and _a <> _b").select("a", "b")

    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    large = split.filter(F.col("size") > SMALL_GROUP)
    padded = F.concat(F.sort_array(F.collect_list("key")), F.array_repeat(F.lit(np.iinfo(np.int64).max), CARRIED))
    smallest = large.groupBy("node").agg(F.slice(padded, 1, CARRIED).alias("smallest"))
    many = (large.join(smallest, "node").join(sets.select("node", "n_shingles", "short"), "node")
            .withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                    "own", "node", "component", "n_shingles", "short", "smallest"))

    def compare(block: pa.Table) -> pa.Table:
        own, node, component, size = (block.column(c).to_numpy() for c in ("own", "node", "component", "n_shingles"))
        bits = np.frombuffer(b"".join(block.column("short").to_pylist()), np.uint64).reshape(-1, SHORT_WORDS)
        smallest = block.column("smallest").combine_chunks().flatten().to_numpy().reshape(-1, CARRIED)
        key = block.column("key")[0].as_py()
        low, high = np.flatnonzero(own == block.column("low")[0].as_py()), np.flatnonzero(own == block.column("high")[0].as_py())
        found = []
        for strip in np.array_split(low, len(low) // 512 + 1):
            apart = np.zeros((len(strip), len(high)), dtype=np.int32)
            for k in range(SHORT_WORDS):
                apart += np.bitwise_count(bits[strip, k][:, None] ^ bits[high, k][None])
            total = size[strip][:, None] + size[high][None]
            near = (apart * (100 + similar.percent) <= total * (100 - similar.percent)) & (component[strip][:, None] != component[high][None])
            i, j = np.nonzero(near)
            i, j = strip[i], high[j]
            here = ~_share_smaller(smallest, i, j, key) & ((own[i] != own[j]) | (i < j))
            found.append((node[i[here]], node[j[here]]))
        a, b = (np.concatenate(x) for x in zip(*found))
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return pairs.unionByName(many.groupBy("key", "low", "high").applyInArrow(compare, "a long, b long")).distinct()
