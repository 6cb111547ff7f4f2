"""Near duplicates by consistent weighted sampling.

A text is a weighted set of five-word shingles: how often each occurs, times
an inverse document frequency.  Improved consistent weighted sampling draws a
shingle and a level of its weight from every text so that two texts draw the
same with a probability equal to their weighted Jaccard similarity.  Groups
of draws (bands) bring similar texts together.

Copies with the same words count as one text from then on.  In each band,
texts are compared with a few texts of their bucket that meet most others, not
with each other, so pairs grow with the size of a bucket and not its square.  Texts that
this leaves apart are then compared with all others that have a rare shingle
in common with them, which every similar pair has.
Pairs are verified on the whole texts, and the links that pass are joined into
classes.

Document frequencies come from a table of counters of fixed size, to which
shingles are assigned by hash.  The load expected from other shingles is
subtracted.  In a very large corpus only frequent shingles stand out from it,
which are those that an inverse document frequency is there to find.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.bit_filter import build_filter, keep_listed
from starloom.llm.components import connected_components
from starloom.llm.shingles import WordHasher, finish, shingles, text_groups
from starloom.llm.storage import materialize, read_corpus

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: At a similarity of 0.8, a pair meets in at least one band with a probability of 0.999.
BANDS = 10
DRAWS_PER_BAND = 3
#: Texts of a bucket that all others are compared with, per round after the first.
LEADERS = 4
#: After a round that finds fewer links than this, what is left goes to the search by rare shingles.
FEW_LINKS = 1_000
#: Counters for document frequencies (4 MB).
COUNTERS_LOG2 = 20
PIECES = 64
#: A shingle that only one text has weighs this much more than one that all texts have.
RARITY = 0.25

_ID_BITS = 44  # of a shingle; the other 20 hold the number of its text within a group
_TABLE_BITS = 14


def _gamma_table(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).gamma(2.0, 1.0, 1 << _TABLE_BITS).astype(np.float32)


#: Values of the random variables r and c of a draw; hash bits choose among them.
_R, _LOG_C = _gamma_table(1), np.log(_gamma_table(2))


class WeightedShingles:
    """The weighted shingles of a group of texts, sorted by text and shingle."""

    def __init__(self, hasher: WordHasher, texts: Sequence[str | None]):
        words, borders = hasher.words(texts)
        values, of_text = shingles(words, borders, SHINGLE_WORDS)
        keys = (of_text.astype(np.uint64) << np.uint64(_ID_BITS)) | (values >> np.uint64(64 - _ID_BITS))
        keys, self.times = np.unique(keys, return_counts=True)
        self.ids = keys & np.uint64((1 << _ID_BITS) - 1)
        self.texts = (keys >> np.uint64(_ID_BITS)).astype(np.int64)
        self.counters = (self.ids & np.uint64((1 << COUNTERS_LOG2) - 1)).astype(np.int64)
        self.borders = borders
        self.words = words

    def weights(self, rarity: np.ndarray) -> np.ndarray:
        return self.times.astype(np.float32) * rarity[self.counters]


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """The weight of each counter's shingles by their document frequency, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, hasher, n = np.zeros(1 << COUNTERS_LOG2, np.uint32), WordHasher(), 0
        for batch in batches:
            texts = batch.column(0).to_pylist()
            n += len(texts)
            for start, end in text_groups(texts):
                counts += np.bincount(WeightedShingles(hasher, texts[start:end]).counters, minlength=1 << COUNTERS_LOG2).astype(np.uint32)
        # In pieces, so that sums are spread over tasks and the driver gets one table, however many partitions there are.
        for number, piece in enumerate(np.split(counts, PIECES)):
            yield pa.RecordBatch.from_pydict({"piece": [number], "counts": [piece.tobytes()], "n": [n if number == 0 else 0]}, schema=schema)

    schema = pa.schema([("piece", pa.int64()), ("counts", pa.binary()), ("n", pa.int64())])
    pieces = docs.select("text").mapInArrow(count, "piece long, counts binary, n long").rdd
    sums = pieces.map(lambda r: (r.piece, (np.frombuffer(r.counts, np.uint32).astype(np.uint64), r.n)))
    sums = dict(sums.reduceByKey(lambda x, y: (x[0] + y[0], x[1] + y[1])).collect())
    if not sums:
        return np.ones(1 << COUNTERS_LOG2, np.float32)
    counts, n = np.concatenate([sums[i][0] for i in range(PIECES)]).astype(np.float32), max(2, sums[0][1])
    frequency = np.clip(counts - counts.mean(), 1, n)
    return (1 + RARITY * (1 - np.log(frequency) / np.log(n))).astype(np.float32)


def draw(group: WeightedShingles, weights: np.ndarray, draws: int) -> tuple[np.ndarray, np.ndarray]:
    """Improved consistent weighted sampling: the texts that have shingles, and a row of ``draws`` samples for each."""
    texts, starts = np.unique(group.texts, return_index=True)
    samples = np.empty((len(texts), draws), np.uint64)
    if not len(texts):
        return texts, samples
    sizes = np.diff(np.append(starts, len(group.ids)))
    log_weights = np.log(weights)
    mask, beta_scale = np.uint64((1 << _TABLE_BITS) - 1), np.float32(2.0**-20)
    for k in range(draws):
        bits = (group.ids + np.uint64(k * 0x632BE59BD9B4E019 & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0x9E3779B97F4A7C15)
        bits = finish(bits)
        r = _R[bits & mask]
        beta = ((bits >> np.uint64(44)).astype(np.float32)) * beta_scale
        level = np.floor(log_weights / r + beta)
        rank = _LOG_C[(bits >> np.uint64(_TABLE_BITS)) & mask] - r * (level - beta) - r
        first = np.flatnonzero(rank == np.repeat(np.minimum.reduceat(rank, starts), sizes))
        chosen = first[np.searchsorted(first, starts)]
        samples[:, k] = finish(bits[chosen] + level[chosen].astype(np.int64).astype(np.uint64))
    return texts, samples


SKETCHES = "doc_id long, words long, bands array<long>, weight double"


def _sketch(rarity):
    """For each text: a hash of all its words, its bands and the sum of its weights."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for start, end in text_groups(texts):
                group = WeightedShingles(hasher, texts[start:end])
                weights = group.weights(rarity.value)
                with_words, samples = draw(group, weights, BANDS * DRAWS_PER_BAND)
                bands = np.zeros((len(with_words), BANDS), np.uint64)
                for i in range(DRAWS_PER_BAND):
                    bands = finish(bands * np.uint64(31) + samples[:, i::DRAWS_PER_BAND])
                rows: list[list[int] | None] = [None] * (end - start)
                for i, row in zip(with_words.tolist(), bands.astype(np.int64).tolist()):
                    rows[i] = row
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(start, end - start),
                        pa.array(_word_digests(group)),
                        pa.array(rows, pa.list_(pa.int64())),
                        pa.array(np.bincount(group.texts, weights, end - start).astype(np.float64)),
                    ],
                    names=["doc_id", "words", "bands", "weight"],
                )

    return run


def _word_digests(group: WeightedShingles) -> np.ndarray:
    """One hash of each text's sequence of words, 0 for none."""
    borders = group.borders
    place = np.arange(len(group.words)) - np.repeat(borders[:-1], np.diff(borders))
    sums = np.concatenate([[0], np.cumsum(finish(group.words + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))]).astype(np.uint64)
    return (sums[borders[1:]] - sums[borders[:-1]]).view(np.int64)


def weighted_similarity(left: Sequence[str], right: Sequence[str], rarity: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts."""
    hasher, out = WordHasher(), []
    for start, end in text_groups([a + b for a, b in zip(left, right)]):
        n = end - start
        a, b = (WeightedShingles(hasher, side[start:end]) for side in (left, right))
        keys = np.concatenate([(g.texts.astype(np.uint64) << np.uint64(_ID_BITS)) | g.ids for g in (a, b)])
        weights = np.concatenate([a.weights(rarity), b.weights(rarity)])
        order = np.argsort(keys, kind="stable")
        keys, weights = keys[order], weights[order]
        same = np.flatnonzero(keys[1:] == keys[:-1])
        shared = np.bincount((keys[same] >> np.uint64(_ID_BITS)).astype(np.int64), np.minimum(weights[same], weights[same + 1]), n)
        total = np.bincount((keys >> np.uint64(_ID_BITS)).astype(np.int64), weights, n)
        out.append(shared / np.maximum(total - shared, 1e-9))
    return np.concatenate(out) if out else np.zeros(0)


RARE_SHINGLES = "doc_id long, component long, weight double, shingle long, rest double"


def _rarest_shingles(rarity, similarity: float):
    """The shingles of each text (doc_id, component, text), rarest first, until less than ``similarity`` of its weight is left.

    ``rest`` is the weight of a shingle and of all that follow it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            texts = batch.column(2).to_pylist()
            for start, end in text_groups(texts):
                group = WeightedShingles(hasher, texts[start:end])
                order = np.lexsort((group.ids, -rarity.value[group.counters], group.texts))
                text, weights = group.texts[order], group.weights(rarity.value)[order].astype(np.float64)
                totals = np.bincount(text, weights, end - start).astype(np.float64)  # integers where there are no words
                rest = np.cumsum(totals)[text] - np.cumsum(weights) + weights
                first = np.flatnonzero(rest >= similarity * totals[text])
                of = pa.array(text[first] + start)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(of),
                        batch.column(1).take(of),
                        pa.array(totals[text[first]]),
                        pa.array(group.ids[order][first].astype(np.int64)),
                        pa.array(rest[first]),
                    ],
                    names=["doc_id", "component", "weight", "shingle", "rest"],
                )

    return run


def shared_bands(sketches: DataFrame) -> DataFrame:
    """A row for each text and bucket that it shares with another text; ``shared`` says how many texts it meets in all."""
    banded = sketches.select("doc_id", "weight", F.posexplode("bands").alias("band", "bucket"))
    banded = banded.select("doc_id", "weight", F.xxhash64("band", "bucket").alias("bucket"))
    sizes = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = materialize(banded.join(sizes, "bucket"), "shared-bands")
    meets = shared.groupBy("doc_id").agg(F.sum("n").alias("shared"))
    return shared.join(meets, "doc_id").select("bucket", "doc_id", "weight", "shared", F.lit(False).alias("led"), F.col("doc_id").alias("component"))


def _components_left() -> list[Column]:
    """The lowest and highest component among members that have not led their bucket."""
    waiting = F.when(~F.col("led"), F.col("component"))
    return [F.min(waiting).alias("low"), F.max(waiting).alias("high")]


def pairs_with_leaders(members: DataFrame, similarity: float, n_leaders: int = LEADERS) -> tuple[DataFrame, DataFrame]:
    """Choose up to ``n_leaders`` leaders for each bucket: texts that meet many others and have not led the bucket yet.

    With several leaders, what a text meets is varied by up to a quarter from
    bucket to bucket, so that similar texts get different leaders.  Returns the members, marked if
    they have led, and the pairs (doc_id, leader) of different components.
    Buckets are left out once all members that have not led are in one component.
    So are pairs whose weights differ too much: texts share at most the weight
    of the lighter one, so its part of the heavier one bounds their similarity.
    Each pair also names the components that it would join, a and b.
    """
    varied = F.col("shared") * (1 + F.pmod(F.xxhash64("doc_id", "bucket"), F.lit(256)) / 1024)
    meets = varied if n_leaders > 1 else F.col("shared")
    rank = F.struct(meets.alias("meets"), "doc_id", "component", "weight")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(n_leaders))
    best = [F.max(F.when(~F.col("led") & (part == i), rank)) for i in range(n_leaders)]
    leaders = (
        members.groupBy("bucket")
        .agg(F.array_compact(F.array(*best)).alias("leaders"), *_components_left())
        .where("low < high")
        .select("bucket", "leaders")
    )
    members = materialize(members.join(leaders, "bucket"), "bucket-members")

    def may_be_similar(leader: Column) -> Column:
        lighter, heavier = F.least("weight", leader["weight"]), F.greatest("weight", leader["weight"])
        # A little below the bound, as weights are sums of rounded numbers.
        return (leader["component"] != F.col("component")) & (lighter >= heavier * (similarity - 0.001))

    # Leaders are ruled out before rows are made for them: most texts of a large group are in their leaders' component already.
    pairs = members.select("doc_id", "component", F.explode(F.filter("leaders", may_be_similar)).alias("leader"))
    led = F.col("led") | F.exists("leaders", lambda leader: leader["doc_id"] == F.col("doc_id"))
    return (
        members.select("bucket", "doc_id", "weight", "shared", led.alias("led"), "component"),
        pairs.select("doc_id", F.col("leader.doc_id").alias("leader"), F.col("component").alias("a"), F.col("leader.component").alias("b")).distinct(),
    )


def pairs_with_rare_shingles(members: DataFrame, texts: DataFrame, rarity, similarity: float) -> DataFrame:
    """The pairs that leaders have left untested and that may be similar, in the form of ``pairs_with_leaders``.

    These are texts of different components that share a bucket which neither
    has led.  All shingles have one order, rarest first.  What two texts share
    is at most what is left of the lighter rest from their first common
    shingle on, and similar texts share at least ``needed`` of their joint
    weight.  So a similar pair has a common shingle near the start of both
    texts, and texts that have only frequent shingles in common do not meet.
    """
    similarity -= 0.001  # as weights are sums of rounded numbers
    needed = similarity / (1 + similarity)
    unfinished = members.groupBy("bucket").agg(*_components_left()).where("low < high").select("bucket")
    waiting = members.where("not led").join(unfinished, "bucket").select("doc_id", "component").distinct()
    rare = texts.join(waiting, "doc_id").select("doc_id", "component", "text").mapInArrow(_rarest_shingles(rarity, similarity), RARE_SHINGLES)
    rare = materialize(rare, "rare-shingles")

    # Most texts with a shingle may be in one component; they need not meet each other.
    held = rare.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"))
    held = held.groupBy("shingle").agg(F.max(F.struct("n", "component")).alias("most"), F.count(F.lit(1)).alias("components"))
    common = held.where("components > 1").select("shingle", F.col("most.component").alias("main"))
    rare = materialize(rare.join(common, "shingle").withColumn("in_main", F.col("component") == F.col("main")).drop("main"), "common-shingles")

    light, heavy = rare.where(F.col("rest") >= 2 * needed * F.col("weight")).alias("x"), rare.alias("y")
    meet = (
        (F.col("x.shingle") == F.col("y.shingle"))
        & (F.col("x.component") != F.col("y.component"))
        & (F.struct("x.weight", "x.doc_id") < F.struct("y.weight", "y.doc_id"))
        & (F.least("x.rest", "y.rest") >= needed * (F.col("x.weight") + F.col("y.weight")))
    )
    ids = [F.col("x.doc_id"), F.col("y.doc_id").alias("leader"), F.col("x.component").alias("a"), F.col("y.component").alias("b")]
    strays = light.where("not x.in_main").join(heavy, meet).select(ids)
    return strays.union(light.where("x.in_main").join(heavy.where("not y.in_main"), meet).select(ids)).distinct()


def similar_texts(sketches: DataFrame, docs: DataFrame, rarity, similarity: float) -> DataFrame:
    """The components (node, component) that verified links between texts with a common band make.

    A text similar to a leader of its bucket is linked to it.  The first round
    has one leader per bucket, the same for most buckets of a large group, so
    that most of its texts are linked by a few comparisons each.  Texts that
    are not may still be similar to another member, so further leaders are
    tried for the buckets that hold more than one component, until a round of
    them finds few links.  The pairs that are untested then are found by their
    rare shingles.
    """
    members = materialize(shared_bands(sketches), "bucket-members")
    # Ids of any sign are listed by their low bits, which are never negative.
    low_bits = F.col("doc_id").bitwiseAND(F.lit((1 << 62) - 1))
    wanted = build_filter(members.select(low_bits.alias("low")), "low")
    texts = materialize(keep_listed(docs.withColumn("low", low_bits), "low", wanted).drop("low"), "texts-to-compare")
    others = texts.select(F.col("doc_id").alias("leader"), F.col("text").alias("other"))

    @F.pandas_udf(T.DoubleType())
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(weighted_similarity(left.tolist(), right.tolist(), rarity.value))

    def links(pairs: DataFrame) -> DataFrame:
        compared = pairs.join(texts, "doc_id").join(others, "leader").where(compare("text", "other") >= similarity)
        return materialize(compared.select("a", "b"), "joined-components")

    def join_classes(classes: DataFrame, found: DataFrame) -> DataFrame:
        joined = connected_components(found).select(F.col("node").alias("component"), F.col("component").alias("into"))
        classes = classes.join(joined, "component", "left").select("node", F.coalesce("into", "component").alias("component"))
        return materialize(classes, "classes")

    classes = members.select(F.col("doc_id").alias("node"), "component").distinct()
    n_leaders = 1
    while True:
        members, pairs = pairs_with_leaders(members, similarity, n_leaders)
        found = links(pairs)
        n_found = found.count()
        if n_found:
            classes = join_classes(classes, found)
            # By document, so that a component with very many texts is spread over tasks.
            members = members.drop("component").join(classes.withColumnRenamed("node", "doc_id"), "doc_id")
        if n_found < FEW_LINKS:
            break
        n_leaders = LEADERS
    found = links(pairs_with_rare_shingles(members, texts, rarity, similarity))
    return classes if found.isEmpty() else join_classes(classes, found)


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose weighted Jaccard similarity is ``similarity`` or more.

    Returns doc_id, class_id (the smallest doc_id of its class) and kept
    (whether it is the class's row that stays), one row per input row.

    Texts without words, null ones too, are copies of each other.  Rows that
    repeat a doc_id are one document.  Rows without a doc_id are not compared
    and stay, with a null class_id.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rarity = docs.sparkSession.sparkContext.broadcast(document_frequencies(docs))
    sketches = materialize(docs.mapInArrow(_sketch(rarity), SKETCHES), "sketches")

    copies = sketches.where("doc_id is not null").groupBy("words").agg(F.min(F.struct("doc_id", "bands", "weight")).alias("first"))
    copies = materialize(copies.select("words", "first.*"), "distinct-texts")
    classes = similar_texts(copies.select("doc_id", "bands", "weight"), docs, rarity, similarity)

    groups = copies.join(classes, copies.doc_id == classes.node, "left").select("words", F.coalesce("component", "doc_id").alias("class_id"))
    return sketches.select("doc_id", "words").join(groups, "words", "left").select(
        "doc_id",
        F.when(F.col("doc_id").isNotNull(), F.col("class_id")).alias("class_id"),
        (F.col("doc_id").isNull() | (F.col("doc_id") == F.col("class_id"))).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each class does, unchanged.  See ``near_duplicates``.

    Rows with the same doc_id but different texts are documents of their own
    here, so that none is dropped because another one is a copy.
    """
    repeated = materialize(docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 and doc_id is not null"), "repeated-ids")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    if not repeated.isEmpty():
        # Ids above all others, the same for rows with the same text.
        own_id = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
        rows = rows.join(repeated, "doc_id", "left").withColumn("doc_id", F.when(F.col("n").isNotNull(), own_id).otherwise(F.col("doc_id")))
    dropped = materialize(near_duplicates(rows.select("doc_id", "text")).where("not kept").select("doc_id"), "dropped-copies")
    return rows.join(dropped, "doc_id", "left_anti").select("row.*")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate classes over the whole ``documents`` table."""
    return near_duplicates(read_corpus(spark, source_dir, "documents").select("doc_id", "text"))
