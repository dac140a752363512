"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

Texts that are equal are grouped first, so the rest works on one row per
different text.  A text is the weighted set of its runs of ``SHINGLE_WORDS``
words.  Two texts are near duplicates if the Jaccard similarity of these sets, with
the uses of each shingle, is ``SIMILARITY`` or more.

Weights only steer the search for such texts: a shingle weighs its uses in the text
times a factor from 1 to ``RAREST``, which follows its inverse document frequency.
The range is narrow, so that the many near copies of a text do not make what they
share worthless.  The frequency is taken from a table of hashed counts over all
different texts.  Only shingles in more than ``COMMON_SHARE`` of them weigh less than
the most, and there are few of them however large the corpus is, so they can be broadcast.

Improved consistent weighted sampling draws ``BANDS * ROWS`` samples per text; two
texts draw the same sample with a probability equal to their weighted Jaccard
similarity.  Texts that agree on a whole band form a group.  Two of them are
compared word by word only if at least ``LEAST_AGREEING`` of all their samples agree,
which the short signatures of the texts tell.

At first every text of a group is compared with the group's smallest id, which
joins large groups of copies without looking at their pairs.  Groups that still
hold several classes are then searched whole, in blocks of ``BLOCK_TEXTS``: every pair
of texts that agree enough is compared, unless links found before it have joined
their classes.  So no pair is left that could still join two classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kforge.llm.components import connected_components, stored
from kforge.session import ship_package

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 10
ROWS = 3
COMMON_SHARE = 0.01
RAREST = 1.2
COUNTERS = 1 << 18
LEAST_AGREEING = 16
BLOCK_TEXTS = 1500
BLOCK = 8192

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def scrambled(values: np.ndarray) -> np.ndarray:
    """64-bit mixing of unsigned integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_uses(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different shingles of a text's word hashes, and the uses of each.

    A text shorter than a shingle has one shingle of all its words.
    """
    hashes = words.astype(np.int64).view(np.uint64)
    width = min(SHINGLE_WORDS, len(hashes))
    rolled = np.zeros(len(hashes) - width + 1, dtype=np.uint64)
    for step in range(width):
        rolled = scrambled(rolled * GOLDEN + hashes[step : len(hashes) - width + 1 + step])
    return np.unique(rolled, return_counts=True)


def weighted(words: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles and their TF-IDF weights; ``common`` has the weight of each hashed counter."""
    shingles, uses = shingle_uses(words)
    return shingles, uses * common[(shingles % np.uint64(COUNTERS)).astype(np.int64)]


def consistent_samples(shingles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One key per band from the improved consistent weighted samples of a set, and a byte per sample."""
    count = BANDS * ROWS
    seeds = scrambled(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN)[:, None]
    best = np.full(count, np.inf, dtype=np.float32)
    chosen = np.zeros(count, dtype=np.uint64)
    low, unit = np.uint64(0xFFFFFFFF), np.float32(2.0**-32)
    for at in range(0, len(shingles), BLOCK):
        block = shingles[at : at + BLOCK]
        logs = np.log(weights[at : at + BLOCK]).astype(np.float32)
        one = scrambled(block ^ seeds)
        two = scrambled(one + GOLDEN)

        def uniform(bits: np.ndarray) -> np.ndarray:
            return (bits.astype(np.float32) + np.float32(0.5)) * unit

        rate = -np.log(uniform(one & low) * uniform(one >> np.uint64(32)))
        level = -np.log(uniform(two & low) * uniform(two >> np.uint64(32)))
        shift = uniform((one ^ (two >> np.uint64(7))) & low)
        step = np.floor(logs / rate + shift)
        value = np.log(level) - rate * (step - shift + 1)
        place = value.argmin(axis=1)
        rows = np.arange(count)
        better = value[rows, place] < best
        best = np.where(better, value[rows, place], best)
        sample = scrambled(block[place] + step[rows, place].astype(np.int64).view(np.uint64) * GOLDEN)
        chosen = np.where(better, sample, chosen)
    keys = np.zeros(BANDS, dtype=np.uint64)
    for row in range(ROWS):
        keys = scrambled(keys * GOLDEN + chosen[row::ROWS])
    return keys.view(np.int64), (chosen & np.uint64(255)).astype(np.uint8).view(np.int8)


def agreeing_in_other_classes(signatures: np.ndarray, classes: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Equal samples of each pair of texts, 0 for pairs that need no comparison.

    These are pairs of one class and those with fewer than ``LEAST_AGREEING`` equal
    samples.  If the texts come from two blocks, only pairs across them count.
    """
    agreeing = np.zeros((len(classes), len(classes)), dtype=np.int8)
    for sample in signatures.T:
        agreeing += sample[:, None] == sample
    wanted = (agreeing >= LEAST_AGREEING) & (classes[:, None] != classes)
    if blocks.min() != blocks.max():
        wanted &= blocks[:, None] != blocks
    return np.where(wanted, agreeing, np.int8(0))


def joining_pairs(
    agreeing: np.ndarray, classes: np.ndarray, texts: list[tuple[np.ndarray, np.ndarray]]
) -> list[tuple[int, int]]:
    """Positions of similar texts whose links join all classes that any pair in ``agreeing`` can join.

    ``texts`` has the shingles of each text and their uses.  The pairs of a text are
    compared in the order of their equal samples.
    """
    joined = np.unique(classes, return_inverse=True)[1]
    numbers = np.unique(np.concatenate([shingles for shingles, _ in texts]), return_inverse=True)[1]
    numbers = np.split(numbers, np.cumsum([len(shingles) for shingles, _ in texts])[:-1])
    totals = [int(uses.sum()) for _, uses in texts]
    own = np.zeros(max(n.max() for n in numbers) + 1, dtype=np.int64)
    found = []
    for one in range(len(texts)):
        others = one + 1 + np.flatnonzero(agreeing[one, one + 1 :] * (joined[one + 1 :] != joined[one]))
        own[numbers[one]] = texts[one][1]
        for other in others[np.argsort(-agreeing[one, others], kind="stable")]:
            if joined[other] == joined[one]:
                continue
            shared = int(np.minimum(own[numbers[other]], texts[other][1]).sum())
            if shared / (totals[one] + totals[other] - shared) >= SIMILARITY:
                found.append((one, int(other)))
                joined[joined == joined[other]] = joined[one]
        own[numbers[one]] = 0
    return found


def searches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each ``search``, which follow each other, also over several batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        search = batch.column("search").to_numpy()
        starts = [0, *(np.flatnonzero(search[1:] != search[:-1]) + 1), len(search)]
        for start, end in zip(starts, starts[1:]):
            if held and held[0].column("search")[0].as_py() != search[start]:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def agreeing_rows(rows: pa.RecordBatch) -> np.ndarray:
    """``agreeing_in_other_classes`` of the rows of a search."""
    return agreeing_in_other_classes(
        rows.column("signature").flatten().to_numpy().reshape(rows.num_rows, -1),
        rows.column("component").to_numpy(zero_copy_only=False),
        rows.column("block").to_numpy(),
    )


def jaccard(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of smaller uses over sum of greater uses of the shingles of two texts."""
    _, a, b = np.intersect1d(one[0], other[0], assume_unique=True, return_indices=True)
    shared = np.minimum(one[1][a], other[1][b]).sum()
    return float(shared / (one[1].sum() + other[1].sum() - shared))


def text_digest() -> Column:
    """SHA-256 of the column ``text``, null as empty."""
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def unused_name(name: str, taken: list[str]) -> str:
    """``name``, with underscores added until no column of ``taken`` has it."""
    while name in {column.lower() for column in taken}:
        name += "_"
    return name


def hashed_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, a digest of the text, and the hashes of its lower-case words."""
    text = F.coalesce("text", F.lit(""))
    return docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id",
        text_digest().alias("digest"),
        F.transform(
            F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: F.hash(w)
        ).alias("words"),
    )


def common_weights(texts: DataFrame) -> np.ndarray:
    """Factor by hashed counter from the inverse document frequency, the same for all but common shingles."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for words in batch.column(0):
                shingles = shingle_uses(words.values.to_numpy())[0] % np.uint64(COUNTERS)
                counts[np.unique(shingles).astype(np.int64)] += 1
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["counter", "n"])

    total = texts.count()
    rows = (
        texts.select("words")
        .mapInArrow(count, "counter bigint, n bigint")
        .groupBy("counter")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") > COMMON_SHARE * total)
        .collect()
    )
    rarity = np.ones(COUNTERS)
    for row in rows:
        rarity[row.counter] = np.log((total + 1) / row.n) / np.log((total + 1) / (COMMON_SHARE * total))
    return 1 + (RAREST - 1) * rarity


def merged_classes(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (``id``, ``component``) after joining the classes that ``links`` between ids connect."""
    of_a = labels.select(F.col("id").alias("a"), F.col("component").alias("x"))
    of_b = labels.select(F.col("id").alias("b"), F.col("component").alias("y"))
    joined = links.join(of_a, "a").join(of_b, "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
    merged = connected_components(joined).select(F.col("id").alias("component"), F.col("component").alias("to"))
    return stored(
        labels.join(merged, "component", "left").select("id", F.coalesce("to", "component").alias("component")),
        "classes",
    )


def near_duplicate_texts(docs: DataFrame) -> DataFrame:
    """Class of every different text of every document.

    Links join texts with a Jaccard similarity of ``SIMILARITY`` or more.  Returns one
    row per ``doc_id`` and different text of it: both keys (the text as SHA-256
    ``digest``), ``copies`` (equal rows), ``class_id`` (smallest document id in the
    class) and ``kept`` (true for one text of one document in each class).  Null and
    empty texts are equal texts.  Rows without an id are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    hashed = hashed_documents(docs)
    members = stored(hashed.groupBy("doc_id", "digest").agg(F.count("*").alias("copies")), "members")
    # Texts are numbered, since a document id may stand for several of them.
    texts = members.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    texts = stored(texts.withColumn("id", F.monotonically_increasing_id()), "texts")
    different = stored(
        hashed.join(texts, ["doc_id", "digest"]).dropDuplicates(["id"]).select("id", "words"), "words"
    )
    weights = spark.sparkContext.broadcast(common_weights(different))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drawn = [
                consistent_samples(*weighted(words.values.to_numpy(), weights.value))
                for words in batch.column(1)
            ]
            keys, signatures = zip(*drawn) if drawn else ((), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(keys, pa.list_(pa.int64())),
                    pa.array(signatures, pa.list_(pa.int8())),
                ],
                ["id", "keys", "signature"],
            )

    key = "bigint"
    sampled = different.mapInArrow(sample, f"id {key}, keys array<bigint>, signature array<tinyint>")
    banded = sampled.select("id", "signature", F.posexplode("keys").alias("band", "key"))
    groups = banded.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    banded = stored(banded.join(groups, ["band", "key"]), "bands")
    wanted = different.join(banded.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    wanted = stored(wanted, "candidates")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = [
                jaccard(shingle_uses(x.values.to_numpy()), shingle_uses(y.values.to_numpy())) >= SIMILARITY
                for x, y in zip(batch.column("words"), batch.column("other_words"))
            ]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs ``a``, ``b`` that are similar enough."""
        return stored(
            pairs.join(wanted.withColumnRenamed("id", "a"), "a")
            .join(wanted.select(F.col("id").alias("b"), F.col("words").alias("other_words")), "b")
            .mapInArrow(compare, f"a {key}, b {key}"),
            "links",
        )

    def with_partner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows that have a text to be compared with in their search."""
        for rows in searches(batches):
            yield rows.filter(pa.array(agreeing_rows(rows).any(axis=1)))

    def join_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links between the classes of each search."""
        for rows in searches(batches):
            texts = [shingle_uses(words.values.to_numpy()) for words in rows.column("words")]
            pairs = joining_pairs(agreeing_rows(rows), rows.column("component").to_numpy(zero_copy_only=False), texts)
            if pairs:
                one, other = (rows.column("id").take(pa.array(side)) for side in zip(*pairs))
                yield pa.RecordBatch.from_arrays([one, other], ["a", "b"])

    def between_classes(labels: DataFrame) -> DataFrame:
        """Links between classes, from the groups that hold several."""
        current = banded.join(labels, "id")
        several = (
            current.groupBy("band", "key")
            .agg(
                F.min("component").alias("first"),
                F.max("component").alias("last"),
                F.ceil(F.count("*") / BLOCK_TEXTS).alias("blocks"),
            )
            .where("first != last")
            .select("band", "key", "blocks")
        )
        compared = (
            current.join(several, ["band", "key"])
            .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
            .withColumn("partner", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "partner"))
            .withColumn("high", F.greatest("block", "partner"))
            .withColumn("search", F.xxhash64("band", "key", "low", "high"))
            .select("search", "id", "signature", "component", "block")
            .repartition("search")
            .sortWithinPartitions("search", "id")
        )
        compared = stored(compared.mapInArrow(with_partner, compared.schema), "searches")
        links = (
            compared.join(wanted, "id")
            .repartition("search")
            .sortWithinPartitions("search", "id")
            .mapInArrow(join_classes, f"a {key}, b {key}")
        )
        return stored(links.distinct(), "links")

    centres = banded.groupBy("band", "key").agg(F.min(F.struct("id", "signature")).alias("centre"))
    equal = F.zip_with("signature", "centre.signature", lambda x, y: x == y)
    around_centres = (
        banded.join(centres, ["band", "key"])
        .where((F.col("id") != F.col("centre.id")) & (F.size(F.filter(equal, lambda x: x)) >= LEAST_AGREEING))
        .select(F.col("id").alias("a"), F.col("centre.id").alias("b"))
        .distinct()
    )
    labels = banded.select("id", F.col("id").alias("component")).distinct()
    labels = merged_classes(labels, verified(around_centres))
    labels = merged_classes(labels, between_classes(labels))
    classes = texts.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    leaders = classes.groupBy("component").agg(F.min(F.struct("doc_id", "id")).alias("leader"))
    classes = classes.join(leaders, "component").select("digest", "id", "leader")
    return members.join(classes, "digest").select(
        "doc_id",
        "digest",
        "copies",
        F.col("leader.doc_id").alias("class_id"),
        (F.struct("doc_id", "id") == F.col("leader")).alias("kept"),
    )


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Class of every document: the smallest id that near-duplicate links reach.

    Returns one row per document: ``doc_id``, ``class_id`` and ``kept`` (the
    document that stands for its class).  An id with several different texts has a row
    for each; see ``near_duplicate_texts`` for odd rows.
    """
    return near_duplicate_texts(docs).select("doc_id", "class_id", "kept")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each class of near duplicates, and all rows without an id.

    Where an id has several different texts, each is judged by itself.  Exact repeats of
    a row count once.
    """
    digest = unused_name("digest", docs.columns)
    kept = near_duplicate_texts(docs).where("kept").select("doc_id", F.col("digest").alias(digest), "copies")
    kept = stored(kept, "kept")
    marked = docs.withColumn(digest, text_digest())

    def rows(chosen: str) -> DataFrame:
        return marked.join(kept.where(chosen).drop("copies"), ["doc_id", digest])

    repeated = rows("copies > 1").dropDuplicates(["doc_id", digest])
    found = rows("copies = 1").unionByName(repeated).select(docs.columns)
    return found.unionByName(docs.where("doc_id is null"))
