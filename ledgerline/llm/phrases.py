"""Collocations: phrases whose words keep company, from phrase counts held in weighted acyclic automata."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored

#: Bytes of text that wait to be counted, most tokens in one automaton, and bytes of text whose phrases share a prefix range.
TEXT_AT_ONCE, TOKENS_AT_ONCE, TEXT_IN_RANGE = 8 << 20, 1 << 19, 8 << 20
#: Phrases of one range that wait to be united.
PENDING_PHRASES = 1 << 20
MAX_WORDS, MIN_COUNT, SHOWN = 3, 10, 2000
#: A phrase goes if a longer one that holds it has at least this share of its count, in per cent.
COVERING_PERCENT = 50
SCORE_SCALE = 1_000_000

#: A-Z in lower case; every character that ends a piece of text becomes a full stop.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz.........")
_KINDS = {"words": pa.binary(), "weight": pa.int64(), "arcs": pa.int32(), "symbol": pa.int32(), "target": pa.int32()}
_AUTOMATA = "lang string, part int, automaton binary"


def _runs_of_equal_rows(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts the rows of some columns of counting numbers, and where in it each different row starts."""
    starts = np.ones(len(columns[0]), bool)
    bits = int(max((c.max(initial=0) for c in columns))).bit_length()
    if bits * len(columns) <= 63:
        key = np.zeros(len(starts), np.int64)
        for column in columns:
            key = key << bits | column
        order = np.argsort(key)
        starts[1:] = np.diff(key[order]) != 0
    else:
        order = np.lexsort(columns[::-1])
        starts[1:] = np.any([np.diff(c[order]) != 0 for c in columns], axis=0)
    return order, starts


@dataclass
class Phrases:
    """Different phrases in sorted order with their counts: one row of symbols for each place, 0 after the last word.

    Symbol i stands for the i-th of the sorted ``words``, from 1.
    """

    words: pa.Array
    symbols: np.ndarray
    counts: np.ndarray

    @classmethod
    def added_up(cls, words: pa.Array, symbols: np.ndarray, counts: np.ndarray) -> Phrases:
        order, starts = _runs_of_equal_rows(list(symbols))
        return cls(words, symbols[:, order[starts]], np.add.reduceat(counts[order], np.flatnonzero(starts)) if len(order) else counts)

    def part(self, rows: np.ndarray) -> Phrases:
        """Some of the phrases, with the words they use."""
        symbols = self.symbols[:, rows]
        used = np.zeros(len(self.words) + 1, np.int32)
        used[symbols] = 1
        used[0] = 0
        return Phrases(self.words.filter(pa.array(used[1:] > 0)), (np.cumsum(used, dtype=np.int32) * used)[symbols], self.counts[rows])


def _sorted_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The different words in sorted order, and the place in it of each given word."""
    encoded = words.dictionary_encode()
    order = pc.array_sort_indices(encoded.dictionary).to_numpy()
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order))
    return encoded.dictionary.take(pa.array(order)), place[encoded.indices.to_numpy()]


def count_phrases(tokens: list[bytes], starting: int, max_words: int) -> Phrases:
    """Phrases that begin at one of the first ``starting`` tokens and cross no full stop; the empty one counts the words."""
    words, place = _sorted_words(pa.array([b".", *tokens], pa.binary()))
    stop, place = place[0], place[1:]
    symbols = np.where(place == stop, 0, place + (place < stop))  # a symbol is a place from 1, less the stop's
    codes = np.concatenate([symbols, np.zeros(max_words, np.int32)]).astype(np.int32)
    begins = np.flatnonzero(codes[:starting])
    columns, rows = [np.zeros((max_words, 1), np.int32)], begins
    for size in range(1, max_words + 1):
        rows = rows[codes[rows + size - 1] > 0]
        phrase = np.zeros((max_words, len(rows)), np.int32)
        for i in range(size):
            phrase[i] = codes[rows + i]
        columns.append(phrase)
    symbols = np.concatenate(columns, axis=1)
    counts = np.ones(symbols.shape[1], np.int64)
    counts[0] = len(begins)
    return Phrases.added_up(words.filter(pc.not_equal(words, b".")), symbols, counts)


def unite(parts: list[Phrases]) -> Phrases:
    """All phrases of the parts, their counts added up."""
    words, place = _sorted_words(pa.concat_arrays([p.words for p in parts]))
    moved, low = [], 0
    for part in parts:
        moved.append(np.concatenate([np.zeros(1, np.int32), place[low:low + len(part.words)] + 1])[part.symbols])
        low += len(part.words)
    return Phrases.added_up(words, np.concatenate(moved, axis=1), np.concatenate([p.counts for p in parts]))


@dataclass
class Automaton:
    """A weighted acyclic automaton: the state that a phrase leads to weighs its count, 0 if it is only the start of others.

    State i has ``arcs[i]`` arcs; ``symbol`` and ``target`` list those of all states in turn, each state's by symbol. The
    last state is the first one of every path.
    """

    words: pa.Array
    weight: np.ndarray
    arcs: np.ndarray
    symbol: np.ndarray
    target: np.ndarray

    @classmethod
    def build(cls, phrases: Phrases) -> Automaton:
        """Go over the sorted phrases from their ends to their starts. States of equal weight with the same only arc are shared."""
        symbols, counts = phrases.symbols, phrases.counts
        places, size = len(symbols), 0
        made = {"weight": [], "arcs": [], "symbol": [], "target": []}
        below, state_below = np.empty(0, np.int64), np.empty(0, np.int64)
        for depth in range(places, -1, -1):
            new = np.zeros(len(counts), bool)
            new[:1] = True
            for column in symbols[:depth]:
                new[1:] |= np.diff(column) != 0
            if depth:
                new &= symbols[depth - 1] > 0
            begins = np.flatnonzero(new)
            weight = counts[begins] if depth == places else np.where(symbols[depth][begins] == 0, counts[begins], 0)
            parent = np.cumsum(new)[below] - 1
            arcs = np.bincount(parent, minlength=len(begins))
            first = np.cumsum(arcs) - arcs
            symbol = symbols[depth][below] if depth < places else below
            one, many = np.flatnonzero(arcs <= 1), np.flatnonzero(arcs > 1)
            only = np.zeros((2, len(one)), np.int64)
            linked = arcs[one] == 1
            only[:, linked] = symbol[first[one][linked]], state_below[first[one][linked]] + 1
            order, starts = _runs_of_equal_rows([weight[one], *only])
            state = np.empty(len(begins), np.int64)
            state[one[order]] = size + np.cumsum(starts) - 1
            kept = np.concatenate([one[order[starts]], many])
            state[many] = size + len(kept) - len(many) + np.arange(len(many))
            listed = np.repeat(first[kept] - np.cumsum(arcs[kept]) + arcs[kept], arcs[kept]) + np.arange(arcs[kept].sum())
            for name, values in (("weight", weight[kept]), ("arcs", arcs[kept]), ("symbol", symbol[listed]), ("target", state_below[listed])):
                made[name].append(values)
            size, below, state_below = size + len(kept), begins, state
        return cls(phrases.words, *(np.concatenate(parts) for parts in made.values()))

    def phrases(self, max_words: int) -> Phrases:
        """Every phrase with a count, by following all paths."""
        first = np.cumsum(self.arcs) - self.arcs
        state, path, found, counts = np.array([len(self.weight) - 1]), np.zeros((max_words, 1), np.int32), [], []
        for depth in range(max_words + 1):
            counted = self.weight[state] > 0
            found.append(path[:, counted])
            counts.append(self.weight[state][counted])
            if depth < max_words:
                leaving = self.arcs[state]
                arc = np.repeat(first[state] - np.cumsum(leaving) + leaving, leaving) + np.arange(leaving.sum())
                path, state = np.repeat(path, leaving, axis=1), self.target[arc]
                path[depth] = self.symbol[arc]
        return Phrases(self.words, np.concatenate(found, axis=1), np.concatenate(counts))

    def compose(self, asked: list[list[bytes]]) -> np.ndarray:
        """Counts of the asked phrases (0 if unknown): all of them follow their arcs together, one word at a time."""
        sizes = np.array([len(p) for p in asked], np.int64)
        places = np.repeat(np.arange(len(asked)), sizes)
        depth = np.arange(len(places)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        symbols = pc.index_in(pa.array([w for p in asked for w in p], pa.binary()), self.words).fill_null(-1).to_numpy() + 1
        width = len(self.words) + 1
        arcs = np.repeat(np.arange(len(self.arcs)), self.arcs) * width + self.symbol
        state = np.full(len(asked), len(self.weight) - 1)
        for d in range(sizes.max(initial=0)):
            row, symbol = places[depth == d], symbols[depth == d]
            wanted = state[row] * width + symbol
            arc = np.minimum(np.searchsorted(arcs, wanted), max(len(arcs) - 1, 0))
            known = (arcs[arc] == wanted) & (state[row] >= 0) if len(arcs) else np.zeros(len(row), bool)
            state[row] = np.where(known, self.target[arc] if len(arcs) else -1, -1)
        return np.where(state >= 0, self.weight[state], 0)

    def row(self, lang: str, part: int) -> pa.RecordBatch:
        """One row of the table of automata, which holds each of them as compressed Arrow columns."""
        columns = {}
        for name, kind in _KINDS.items():
            values = getattr(self, name)
            columns[name] = pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values if name == "words" else pa.array(values, kind))
        batch, sink = pa.record_batch(columns), pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(batch)
        return pa.record_batch({"lang": pa.array([lang]), "part": pa.array([part], pa.int32()), "automaton": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    @classmethod
    def read(cls, automaton: pa.BinaryScalar) -> Automaton:
        columns = pa.ipc.open_stream(automaton.as_buffer()).read_next_batch()
        return cls(columns["words"][0].values, *(columns[c][0].values.to_numpy() for c in list(_KINDS)[1:]))


def _range_of(first: Column | np.ndarray, second: Column | np.ndarray, ranges: int) -> Column | np.ndarray:
    """The range of phrases that begin with two words, from the words' checksums (0 for a missing word)."""
    return (first * 31 + second * 17) % ranges


def _shards(lang: str, texts: list[bytes], max_words: int, ranges: int) -> Iterator[pa.RecordBatch]:
    """One automaton of the texts' phrases for each run of tokens and range of first words."""
    tokens = b".".join(texts).translate(_PLAIN).replace(b".", b" . ").split()
    for low in range(0, len(tokens), TOKENS_AT_ONCE):
        found = count_phrases(tokens[low:low + TOKENS_AT_ONCE + max_words - 1], TOKENS_AT_ONCE, max_words)
        checksums = np.array([0, *map(crc32, found.words.to_pylist())], np.int64)
        second = checksums[found.symbols[1]] if max_words > 1 else 0
        part = _range_of(checksums[found.symbols[0]], second, ranges).astype(np.int32)
        order = np.argsort(part, kind="stable")
        ends = np.flatnonzero(np.diff(part[order], append=-1)) + 1
        for start, end in zip([0, *ends], ends):
            yield Automaton.build(found.part(order[start:end])).row(lang, int(part[order[start]]))


def phrase_automata(documents: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> tuple[DataFrame, int]:
    """Automata of all phrases with at least ``min_count`` occurrences, by language and range of first words.

    Tasks count the phrases of the texts they read and send an automaton to each range. There the automata of a range are
    united a few at a time, so that memory holds its different phrases once. Also returns the number of ranges.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")).filter("text IS NOT NULL")
    ranges = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TEXT_IN_RANGE

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts_of, size_of = defaultdict(list), Counter()
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                texts_of[lang].append(text.as_py())
                size_of[lang] += len(texts_of[lang][-1])
                if size_of.total() > TEXT_AT_ONCE:
                    largest = max(size_of, key=size_of.get)
                    del size_of[largest]
                    yield from _shards(largest, texts_of.pop(largest), max_words, ranges)
        for lang, texts in texts_of.items():
            yield from _shards(lang, texts, max_words, ranges)

    def finished(group: tuple[str, int], parts: list[Phrases]) -> Iterator[pa.RecordBatch]:
        whole = unite(parts)
        frequent = np.flatnonzero(whole.counts >= min_count)
        if len(frequent):
            yield Automaton.build(whole.part(frequent)).row(*group)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, parts, waiting = None, [], 0
        for batch in batches:
            for i in range(len(batch)):
                own = batch["lang"][i].as_py(), batch["part"][i].as_py()
                if own != group and parts:
                    yield from finished(group, parts)
                    parts, waiting = [], 0
                group = own
                parts.append(Automaton.read(batch["automaton"][i]).phrases(max_words))
                waiting += len(parts[-1].counts)
                if waiting > PENDING_PHRASES and len(parts) > 1:
                    parts, waiting = [unite(parts)], 0
        if parts:
            yield from finished(group, parts)

    shards = texts.mapInArrow(count, _AUTOMATA).repartition("lang", "part").sortWithinPartitions("lang", "part")
    return stored(shards.mapInArrow(gather, _AUTOMATA), "phrase-automata"), ranges


def _listed(automata: DataFrame, max_words: int) -> DataFrame:
    """Every phrase of the automata: lang, phrase (array of words), a."""

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                found = Automaton.read(batch["automaton"][i]).phrases(max_words)
                filled = found.symbols.T > 0
                words = found.words.take(pa.array(found.symbols.T[filled] - 1)).cast(pa.string())
                offsets = np.concatenate([[0], np.cumsum(filled.sum(axis=1))])
                yield pa.record_batch({"lang": pa.array([batch["lang"][i].as_py()] * len(filled), pa.string()),
                                       "phrase": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words), "a": pa.array(found.counts)})

    return automata.mapInArrow(phrases, "lang string, phrase array<string>, a long")


def count_parts(automata: DataFrame, parts: DataFrame, ranges: int) -> DataFrame:
    """Look up different phrases (lang, phrase) in the automata of their ranges; adds their count ``f``."""

    def look_up(asked: pa.Table, held: pa.Table) -> pa.Table:
        phrases = [[w.encode() for w in p] for p in asked["phrase"].to_pylist()]
        counts = sum((Automaton.read(a).compose(phrases) for a in held["automaton"]), np.zeros(len(phrases), np.int64))
        return asked.select(["lang", "phrase"]).append_column("f", pa.array(counts))

    def checksum(place: int) -> Column:
        return F.coalesce(F.crc32(F.get("phrase", F.lit(place)).cast("binary")), F.lit(0))

    asked = parts.withColumn("part", _range_of(checksum(0), checksum(1), ranges).cast("int"))
    return asked.groupBy("lang", "part").cogroup(automata.groupBy("lang", "part")).applyInArrow(look_up, "lang string, phrase array<string>, f long")


def _parts_inside(phrase: str, max_words: int) -> Column:
    """All shorter phrases of at least two words inside a phrase."""
    size = F.size(phrase)
    spans = [F.when(size >= start + length - 1, F.slice(phrase, start, length)) for length in range(2, max_words)
             for start in range(1, max_words - length + 2)]
    inside = [F.when(F.size(span) < size, span) for span in spans]
    return F.array_compact(F.array(*inside))


def collocations(documents: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, shown: int = SHOWN) -> DataFrame:
    """The ``shown`` best-scored phrases of 2 to ``max_words`` words of each language.

    Words are separated by blanks and tabs, and phrases do not cross . , ; : ! ? or line ends; A-Z counts as a-z. A phrase
    with count a that is cut into a first part with count l and a rest with count r has the score floor(10^6 a^2 / (l r)); its
    lowest-scoring cut counts, of equals the one with the shortest first part. Phrases rarer than ``min_count`` are left out, and
    so are those inside a longer one with at least half their count. Returns lang, rank, phrase, a, l, r, n (the words
    of the language) and score, equal scores by falling a and then by phrase.

    A NULL lang counts as ``und`` and a NULL text as empty; repeated rows count each; other columns are ignored; an empty table
    gives an empty result.
    """
    automata, ranges = phrase_automata(documents, max_words, min_count)
    listed = stored(_listed(automata, max_words), "phrases")
    size = F.size("phrase")
    candidates = listed.filter(size > 1)
    cuts = candidates.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.slice("phrase", F.lit(1), F.col("k")), "rest": F.slice("phrase", F.col("k") + 1, size)})
    asked = cuts.select("lang", F.explode(F.array("first", "rest")).alias("phrase")).distinct()
    counts = stored(count_parts(automata, asked, ranges), "phrase-parts")
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(count)), ["lang", part])
    score = F.expr(f"a_ * a_ * {SCORE_SCALE} div (cast(l as decimal(19)) * cast(r as decimal(19)))")  # may pass 64 bits
    scored = cuts.withColumn("a_", F.col("a").cast("decimal(19)")).withColumn("score", score)
    scored = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    held = candidates.filter(size > 2).select("lang", "a", F.explode(_parts_inside("phrase", max_words)).alias("phrase"))
    longer = held.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    covered = F.coalesce(F.col("longer") * 100 >= F.col("a") * COVERING_PERCENT, F.lit(False))
    kept = scored.join(longer, ["lang", "phrase"], "left").filter(~covered)
    kept = kept.select("lang", F.array_join("phrase", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= shown)
    words = listed.filter(size == 0).select("lang", F.col("a").alias("n"))
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
