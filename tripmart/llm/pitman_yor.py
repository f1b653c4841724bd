"""Language-model scores of texts by a hierarchical Pitman-Yor model.

Words are customers of restaurants: one for each previous word, all sharing a parent that
stands for the word's overall use.  Gibbs sampling seats them again and again.  Given each
restaurant's number of tables and each word's overall probability, the word pairs are
independent, so a sweep goes over the repeated pairs and sums their new tables by word.  A
pair that occurs once always takes one table.  Every draw is a hash of its pair, so the scores
don't depend on how rows are partitioned, nor on tasks that run twice.

Up to ``VOCABULARY`` frequent words have a restaurant and a dish of their own; the others share
one and are told apart by their counts.  So a pair is one number of few digits, and all that
is known about words fits in arrays that every task gets.  What the corpus says about pairs
grows with it and stays in tables.
"""

from __future__ import annotations

import math
import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.texts import SLICE
from tripmart.session import checkpoint_dir

END = xxhash.xxh64_intdigest(b"\n")
#: A number for each byte: the same for both cases of a letter, and 0 for blanks.
LETTERS = np.array([0 if bytes([b]).isspace() else xxhash.xxh64_intdigest(bytes([b])) for b in bytes(range(256)).lower()], np.uint64)
#: Bytes hashed at once, and the powers of an odd number and of its inverse that tell places in a word apart.
BLOCK, STEP = 1 << 16, 0x9E3779B97F4A7C17
POWERS, INVERSES = (np.cumprod(np.array([1] + [base] * BLOCK, np.uint64)) for base in (STEP, pow(STEP, -1, 1 << 64)))
#: Words with a restaurant of their own, frequent pairs sent to every task, and tokens counted before a task hands them on.
VOCABULARY, FREQUENT_PAIRS, COUNTED_TOKENS = 250_000, 1_000_000, 3_000_000
#: Passes over the repeated pairs, and seatings averaged.
SWEEPS, SAMPLES = 4, 4
#: A pair is the number of its first word times this, plus that of its second; number 0 stands for all rare words.
PLACES = 1 << 24
#: 64-bit words of the bitmap that tells which pairs have an entry in the table.
BITMAP = 1 << 20
#: Spark's setting that removes a query's shuffle files when it ends.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and the number of tokens of each text.

    A word's hash is the sum of its letters' numbers, each times a power for its distance from
    the last letter.  Blanks are 0, so running sums over a block of text give all its words at once.
    """
    lines = [text.encode() + b"\n" for text in texts]
    data, ends = np.frombuffer(b"".join(lines), np.uint8), np.cumsum([len(line) for line in lines]) - 1
    blank = (LETTERS == 0)[data]
    last = np.append(blank[1:] > blank[:-1], False)
    last[ends] = True
    marks = np.flatnonzero(last)
    hashes, carried, done = np.empty(len(marks), np.uint64), np.zeros(1, np.uint64), 0
    for start in range(0, len(data), BLOCK):
        part = data[start : start + BLOCK]
        sums = np.cumsum(LETTERS[part] * POWERS[: len(part)]) + carried
        until = int(np.searchsorted(marks, start + len(part)))
        at = marks[done:until] - start
        hashes[done:until] = np.diff(sums[at], prepend=np.uint64(0)) * INVERSES[at]
        carried = (sums[-1:] - sums[at[-1:]] if len(at) else sums[-1:]) * INVERSES[BLOCK]  # a word that goes on in the next block
        done = until
    upto = np.searchsorted(marks, ends)
    hashes[upto] = END
    return hashes.view(np.int64), np.diff(upto, prepend=-1)


def most_frequent(rows: DataFrame, column: str, most: int) -> Column:
    """A condition that holds for at most ``most`` rows, those of the largest numbers in a column; rows of equal numbers stay together."""
    size = F.floor(F.log2(column) * 8)
    cut, left = 1 << 20, most
    for row in rows.where(F.col(column) > 0).groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        left -= row["count"]
        if left < 0:
            break
        cut = row["size"]
    return (F.col(column) > 0) & (size >= cut)


def stored(rows: DataFrame) -> DataFrame:
    """The rows written once to the session's checkpoint folder, packed by column; what was shuffled for them is removed."""
    spark = rows.sparkSession
    path = posixpath.join(checkpoint_dir(spark), f"pairs-{uuid.uuid4().hex}")
    before = spark.conf.get(CLEAN_UP)
    spark.conf.set(CLEAN_UP, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.parquet(path)


def counts(texts: DataFrame, keys) -> DataFrame:
    """``key, count, total``: how often each key occurs in the ``learned`` texts and in all, where ``keys`` makes one of each token."""
    names = ["key", "count", "total"]

    def counted(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        found, learned = map(np.concatenate, zip(*parts))
        distinct, total = np.unique(found, return_counts=True)
        count = np.zeros_like(total)
        own, times = np.unique(found[learned], return_counts=True)
        count[np.searchsorted(distinct, own)] = times
        return pa.RecordBatch.from_arrays(list(map(pa.array, (distinct, count, total))), names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                words, sizes = tokens(part.column("text").to_pylist())
                held.append((keys(words), np.repeat(np.array(part.column("learned").to_pylist(), bool), sizes)))
                size += len(words)
                if size >= COUNTED_TOKENS:
                    yield counted(held)
                    held, size = [], 0
        if held:
            yield counted(held)

    return texts.select("text", "learned").mapInArrow(run, "key long, count long, total long").groupBy("key").agg(F.sum("count").alias("count"), F.sum("total").alias("total"))


def numbered(known: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The place of each number among the sorted known ones, from 1 on; 0 for any other."""
    if not len(known):
        return np.zeros(len(words), np.int64)
    distinct, at = np.unique(words, return_inverse=True)
    place = np.minimum(np.searchsorted(known, distinct), len(known) - 1)
    return np.where(known[place] == distinct, place + 1, 0)[at]


def pairs_of(known: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's number, and that of its pair with the word before it; before the first one stands an end."""
    number = numbered(known, np.concatenate((np.array([END], np.uint64).view(np.int64), words)))
    return number[1:], number[:-1] * PLACES + number[1:]


def chances(keys: np.ndarray, *salt: int) -> np.ndarray:
    """A number between 0 and 1 for each key and salt."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64)
        for s in salt:
            x = (x + np.uint64(s + 1)) * np.uint64(0x9E3779B97F4A7C15)
            x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
            x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
            x ^= x >> np.uint64(31)
    return ((x >> np.uint64(11)).astype(float) + 0.5) / 2.0**53


def seat(customers: np.ndarray, new_table: np.ndarray, discount: float, keys: np.ndarray, seed: int) -> np.ndarray:
    """Number of tables that a dish's customers take, arriving one by one.

    ``new_table`` is the weight of opening another table.  From the 16th customer on, groups of
    a quarter of those seated arrive together, and a normal draw stands for theirs.
    """
    order = np.argsort(-customers, kind="stable")
    left, weight, own = customers[order], new_table[order], keys[order]
    tables, seated, step = np.minimum(left, 1).astype(float), 1, 0
    active = int(np.searchsorted(-left, -seated))
    while active:
        most = seated // 4 if seated >= 16 else 1
        chance = weight[:active] / (weight[:active] + seated - discount * tables[:active])
        drawn = chances(own[:active], seed, step)
        if most == 1:
            tables[:active] += drawn < chance
        else:
            group = np.minimum(left[:active] - seated, most)
            spread = np.sqrt(-2 * np.log(drawn)) * np.cos(2 * np.pi * chances(own[:active], seed, step, 1))
            tables[:active] += np.clip(np.rint(group * chance + spread * np.sqrt(group * chance * (1 - chance))), 0, group)
        seated, step = seated + most, step + 1
        active = int(np.searchsorted(-left, -seated))
    out = np.empty_like(tables)
    out[order] = tables
    return out


def likeliest_strength(customers: float, tables: float, discount: float) -> float:
    """The concentration under which this many customers most likely take this many tables."""
    if customers < 2 or tables < 1:
        return 1.0
    grid = 10.0 ** np.arange(-1, 10, 0.1)
    log = [math.lgamma(g / discount + tables) - math.lgamma(g / discount + 1) - math.lgamma(g + customers) + math.lgamma(g + 1) for g in grid]
    return float(grid[int(np.argmax(log))])


def digamma(x: np.ndarray) -> np.ndarray:
    """Derivative of the log gamma function, for positive numbers."""
    return np.log(x + 2.5 + 1 / (24 * (x + 3))) - 1 / x - 1 / (x + 1) - 1 / (x + 2)


def _share(ones: int, twos: int) -> float:
    """The discount that fits so many dishes of one and of two customers."""
    return min(0.95, max(0.05, ones / max(1, ones + 2 * twos)))


class Seating:
    """What is known about every word: its tokens, its tables in all restaurants, the tables in its own one, and its overall probability."""

    def __init__(self, tokens: np.ndarray, discount: float):
        self.tokens, self.discount, self.strength = tokens.astype(np.float32), discount, 1.0
        self.opened, self.overall = np.zeros((2, len(tokens)), np.float32)  # with these, every pair takes one table at first

    def sum_up(self, tables: np.ndarray, opened: np.ndarray, sweep: int) -> None:
        """Take the number of tables by dish and by restaurant, seat them in the parent and fit the strengths."""
        self.opened = opened.astype(np.float32)
        total, dishes, base = float(tables.sum()), float((tables > 0).sum()), 1 / len(tables)
        discount = _share(int((tables == 1).sum()), int((tables == 2).sum()))
        strength = likeliest_strength(total, dishes, discount)
        fresh = np.full(len(tables), (strength + discount * dishes) * base)
        above = sum(seat(tables, fresh, discount, np.arange(len(tables)), 1000 * sweep + k) for k in range(SAMPLES)) / SAMPLES
        strength = likeliest_strength(total, float(above.sum()), discount)
        self.overall = (tables - discount * above + (strength + discount * above.sum()) * base) / (strength + total)
        rooms, ratio = self.tokens > 0, self.strength / self.discount
        gain = float(np.sum(digamma(ratio + np.maximum(opened[rooms], 1)) - digamma(ratio + 1)))
        loss = float(np.sum(digamma(self.strength + self.tokens[rooms]) - digamma(self.strength + 1)))
        if gain > 0 and loss > 0 and sweep < SWEEPS:  # the last tables keep the strength that they were drawn with
            self.strength *= gain / self.discount / loss  # a step towards the likeliest strength of all restaurants together

    def weight(self, pairs: np.ndarray) -> np.ndarray:
        """The weight of another table for the second word in the restaurant of the first."""
        return (self.strength + self.discount * self.opened[pairs // PLACES]) * self.overall[pairs % PLACES]

    def log_chance(self, pairs: np.ndarray, count: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Log10 probability of the second word after the first."""
        return np.log10((count - self.discount * tables + self.weight(pairs)) / (self.strength + self.tokens[pairs // PLACES]))


class Sums:
    """Tables by dish and by restaurant, added up over the pairs of a task."""

    def __init__(self, size: int):
        self.by = np.zeros((2, size), np.int64)

    def add(self, pairs: np.ndarray, tables: np.ndarray) -> None:
        np.add.at(self.by[0], pairs % PLACES, tables)
        np.add.at(self.by[1], pairs // PLACES, tables)

    def batch(self, *more: str) -> pa.RecordBatch:
        """``key, count`` of all that are not 0, and zeros for further columns; a restaurant has a negative key."""
        dish, room = map(np.flatnonzero, self.by)
        keys, tables = np.concatenate((dish, -1 - room)), np.concatenate((self.by[0, dish], self.by[1, room]))
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(tables), *[pa.array(np.zeros_like(keys))] * len(more)], names=["key", "count", *more])


def summed(rows: DataFrame, size: int) -> np.ndarray:
    """The sums of all tasks, by dish and by restaurant."""
    sums = rows.groupBy("key").agg(F.sum("count").alias("count")).toArrow()
    key, count, out = sums["key"].to_numpy(), sums["count"].to_numpy(), np.zeros((2, size), np.int64)
    out[0, key[key >= 0]], out[1, -1 - key[key < 0]] = count[key >= 0], count[key < 0]
    return out


def repeated_pairs(pairs: DataFrame, size: int) -> tuple[DataFrame, np.ndarray]:
    """The learnt pairs that all texts have more than once, and the tables of those learnt once, by dish and by restaurant."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once = Sums(size)
        for batch in batches:
            key, count, total = (batch.column(c).to_numpy() for c in ("key", "count", "total"))
            once.add(key[count == 1], 1)
            yield batch.filter(pa.array((count > 0) & (total > 1)))
        yield once.batch("total")

    table = stored(pairs.mapInArrow(run, pairs.schema))
    return table.where("total > 1").select("key", "count"), summed(table.where("total = 0"), size)


def fit(pairs: DataFrame, once: np.ndarray, tokens: np.ndarray) -> Seating:
    """Seat the pairs (``key, count``) learnt more than once beside the tables of the others; ``tokens`` counts each word."""
    repeated = pairs.where("count > 1")
    seating = Seating(tokens, _share(int(once[0].sum()), repeated.where("count = 2").count()))
    for sweep in range(SWEEPS + 1):
        shared = pairs.sparkSession.sparkContext.broadcast(seating)

        def drawn(batches: Iterator[pa.RecordBatch], shared=shared, sweep=sweep) -> Iterator[pa.RecordBatch]:
            seating = shared.value
            sums = Sums(len(seating.tokens))
            for batch in batches:
                keys, count = (c.to_numpy() for c in batch.columns)
                sums.add(keys, seat(count, seating.weight(keys), seating.discount, keys, sweep).astype(np.int64))
            yield sums.batch()

        seating.sum_up(*(once + summed(repeated.mapInArrow(drawn, "key long, count long"), len(tokens))), sweep)
    return seating


def word_keys(words: np.ndarray) -> np.ndarray:
    """Negative keys for word hashes, apart from those of pairs and of small negative numbers."""
    return words & ((1 << 62) - 1) | -(1 << 63)


def word_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Log10 of one more than each rare word's count, under the word's key."""
    for batch in batches:
        log = pa.array(np.log10(batch.column("count").to_numpy() + 1.0))
        yield pa.RecordBatch.from_arrays([pa.array(word_keys(batch.column("key").to_numpy())), log, log], names=["key", "new", "once"])


def bits_of(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place and value of each pair's bit in the bitmap."""
    bit = (chances(pairs, 7) * (BITMAP * 64)).astype(np.int64)
    return bit >> 6, np.uint64(1) << (bit & 63).astype(np.uint64)


def bitmap(pairs: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the bits of all pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(BITMAP, np.uint64)
        for batch in batches:
            place, bit = bits_of(batch.column("key").to_numpy())
            np.bitwise_or.at(own, place, bit)
        used = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(own[used].view(np.int64))], names=["place", "bits"])

    found = pairs.select("key").mapInArrow(run, "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    whole = np.zeros(BITMAP, np.uint64)
    whole[found["place"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return whole


def score_texts(docs: DataFrame, learned_from: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the rows where ``learned_from`` holds and score every whole text.

    Columns: ``id_col, n_tokens, n_known`` (tokens that training has),
    ``train_tokens, base_score`` (log10 probability by add-one word counts) and ``score`` (by
    this model).  A token is a word or the end of a text; an empty or null text
    is an end alone.  Without training rows every word is unseen.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    given = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(learned_from, F.lit(False)).alias("learned"))
    words = stored(counts(given, lambda words: words).where("count > 0").select("key", "count"))
    size, total = words.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first()
    frequent = most_frequent(words, "count", VOCABULARY)
    top = words.where(frequent).toArrow().sort_by("key")
    known, own = top["key"].to_numpy(), top["count"].to_numpy()
    rare = words.where(~frequent)
    vocabulary = broadcast(known)
    pairs, once = repeated_pairs(counts(given, lambda words: pairs_of(vocabulary.value, words)[1]), len(own) + 1)
    seating = fit(pairs, once, np.concatenate(([total - int(own.sum())], own)))
    model = broadcast((known, np.append(own, 0), seating))

    def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What a pair's count adds to the log probability of a new pair, and to that of a pair learnt once."""
        seating = model.value[2]
        for batch in batches:
            keys, count = (c.to_numpy() for c in batch.columns)
            tables = sum(seat(count, seating.weight(keys), seating.discount, keys, 100 + k) for k in range(SAMPLES)) / SAMPLES
            log = seating.log_chance(keys, count, tables)
            more = [(log - seating.log_chance(keys, n, n)).astype(np.float32) for n in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *map(pa.array, more)], names=["key", "new", "once"])

    often = most_frequent(pairs, "count", FREQUENT_PAIRS)
    entries = lambda some: some.mapInArrow(gains, "key long, new float, once float")
    head = entries(pairs.where(often)).toArrow().sort_by("key")
    lookup = broadcast((head["key"].to_numpy(), np.stack([head["new"].to_numpy(), head["once"].to_numpy()]), bitmap(pairs.where(~often))))
    norm, rare_norm = math.log10(total + size + 1), math.log10(total - int(own.sum()) + size - len(own) + 1)
    id_type = docs.schema[id_col].dataType
    names = ["row", "id", "kind", "key", "n_tokens", "n_known", "base_score", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (known, own, seating), (frequent, more, bits) = model.value, lookup.value
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                words, sizes = tokens(part.column("text").to_pylist())
                owner, rows, n = np.repeat(np.arange(len(sizes)), sizes), part.column("row").to_numpy(), len(sizes)
                number, keys = pairs_of(known, words)
                # Without an entry, a pair of a learnt text occurs there alone, and one of another text is new.
                learned = np.array(part.column("learned").to_pylist(), int)[owner]
                log = seating.log_chance(keys, learned, learned)
                place = numbered(frequent, keys)
                log[place > 0] += more[learned[place > 0], place[place > 0] - 1]
                slot, bit = bits_of(keys)
                count = own[number - 1]
                sums = [np.bincount(owner, w, n) for w in (count > 0, np.log10(count + 1.0) - norm, log)]
                yield pa.RecordBatch.from_arrays([pa.array(rows), part.column("id"), pa.array(np.zeros(n, np.int32)), pa.array(-1 - rows), pa.array(sizes), pa.array(sums[0].astype(np.int64)), *(pa.array(x.astype(float)) for x in sums[1:])], names=names)
                # What tables have to tell: kinds 1 and 2 are pairs of new and of learnt texts, kind 3 rare words.
                for kind, some, key in ((1 + learned, (place == 0) & (bits[slot] & bit > 0), keys), (np.full(len(keys), 3), number == 0, word_keys(words))):
                    none = [pa.nulls(int(some.sum()), t) for t in (part.column("id").type, pa.int64(), pa.int64(), pa.float64(), pa.float64())]
                    yield pa.RecordBatch.from_arrays([pa.array(rows[owner[some]]), none[0], pa.array(kind[some].astype(np.int32)), pa.array(key[some]), *none[1:]], names=names)

    kinds = [T.LongType(), id_type, T.IntegerType(), *[T.LongType()] * 3, *[T.DoubleType()] * 2]
    schema = T.StructType([T.StructField(name, kind) for name, kind in zip(names, kinds)])
    parts = given.select("id", "text", "learned", F.monotonically_increasing_id().alias("row")).mapInArrow(run, schema)  # the number travels with its parts
    of_words = rare.mapInArrow(word_gains, "key long, new double, once double")
    told = entries(pairs.where(~often)).unionByName(of_words)
    log, is_rare = F.coalesce(F.when(F.col("kind") == 2, F.col("once")).otherwise(F.col("new")), F.lit(0.0)), F.col("kind") == 3
    sums = parts.join(told, "key", "left").groupBy("row").agg(
        F.first("id", ignorenulls=True).alias(id_col), F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.count_if(is_rare & F.col("new").isNotNull())).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.sum("base_score") + F.sum(F.when(is_rare, log).otherwise(0.0))).alias("base_score"), (F.sum("score") + F.sum(F.when(is_rare, log - rare_norm).otherwise(log))).alias("score"))
    return sums.drop("row")
