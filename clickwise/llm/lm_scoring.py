"""Log-probabilities of whole texts under an n-gram model of the whole corpus.

The model is a weighted backoff automaton.  Its states are the contexts seen in
training: two words, one word, or none.  A state has an arc for each word that
followed it, weighted with the smoothed log-probability, and a failure arc to
the context without its first word, weighted with the mass left for all other
words.  A text is read once from left to right: the state takes the arc of the
next word, or fails to shorter contexts until one has it, and the weights add up.

The counts behind the automaton cover every training text, so they grow with
the corpus and are never gathered in one place.  Texts are packed into blocks
of word numbers.  Each block sends its distinct sequences of one to three words,
as hashes with its own training counts, to the parts that own the hashes; those
add up the counts of all blocks and answer each block with the corpus totals of
just what it asked for.  From these a block builds the part of the automaton
that its texts can reach.  Blocks and parts have a fixed size, so a larger
corpus means more of them and no larger tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.frames import LOWER_ASCII, id_bucket, persist_and_free
from clickwise.sources.sinks import persist_table

BLOCK_TOKENS = 1_000_000
# Word sequences of one length, over all blocks, that one part adds up.
PART_GRAMS = 3_000_000
# How many observations of a context its failure arc is worth.
BACKOFF_WEIGHT = 500.0
# Two words are a state if training texts have them this often.
STATE_COUNT = 2
# Long texts are read in pieces of this many tokens side by side.
PIECE = 1_024

END = b" end"  # words have no spaces
START_HASH = xxhash.xxh64_intdigest(b" start")
HASH_BITS = 56

BLOCKS = """block bigint, doc_ids array<bigint>, held_out array<boolean>, lengths array<int>,
            words binary, hashes binary, train_tokens bigint, tokens bigint"""


def _pack(values: np.ndarray) -> bytes:
    """Numbers as compressed byte planes: the high bytes of small numbers then
    lie together and vanish."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _mix(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of pairs of hashes."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row at a time: each may hold a whole block."""
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def _numbers() -> defaultdict[bytes, int]:
    """Numbers words in the order in which they are first looked up."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    numbers[END]
    return numbers


def _blocks(block_tokens: int):
    """(doc_id, held_out, text) batches to blocks of numbered words.

    Word 0 is the end of a text, which closes every text."""
    types = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()),
             pa.binary(), pa.binary(), pa.int64(), pa.int64())
    names = ["block", "doc_ids", "held_out", "lengths", "words", "hashes", "train_tokens", "tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made, size = TaskContext.get().partitionId(), 0, 0
        numbers = _numbers()
        ids, held, lengths, words = [], [], [], []

        def block() -> pa.RecordBatch:
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
            train = sum(n for n, out in zip(lengths, held) if not out)
            row = ((task << 32) + made, ids, held, lengths,
                   _pack(np.concatenate(words)), _pack(hashes), train, size)
            return pa.RecordBatch.from_arrays(
                [pa.array([value], kind) for value, kind in zip(row, types)], names=names)

        for batch in batches:
            texts = batch.column(2).cast(pa.large_binary())
            for doc_id, out, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
                tokens = (text.as_py() or b"").translate(LOWER_ASCII).split()
                words.append(np.fromiter(map(numbers.__getitem__, tokens), np.uint32, len(tokens)))
                words.append(np.zeros(1, np.uint32))
                ids.append(doc_id)
                held.append(out)
                lengths.append(len(tokens) + 1)
                size += lengths[-1]
                if size >= block_tokens:
                    yield block()
                    made, size, numbers = made + 1, 0, _numbers()
                    ids, held, lengths, words = [], [], [], []
        if ids:
            yield block()
    return run


class TextBlock:
    """A block's tokens and its distinct sequences of one, two and three words.

    Sequences are numbered.  A pair is (``context`` word, ``next`` word), a
    triple is (``pair_context`` pair, ``third`` word) and ends in ``pair_end``."""

    def __init__(self, row: dict):
        self.lengths = np.array(row["lengths"], np.int64)
        self.words = _unpack(row["words"], np.uint32).astype(np.int64)
        hashes = _unpack(row["hashes"], np.uint64)
        self.first = np.cumsum(self.lengths) - self.lengths
        self.held_out = np.array(row["held_out"], bool)
        self.start = start = len(hashes)  # the context before a text's first word
        before = np.concatenate([[start], self.words[:-1]])
        before[self.first] = start
        pairs, pair = np.unique(before * start + self.words, return_inverse=True)
        self.context, self.next = pairs // start, pairs % start
        later = np.ones(len(self.words), bool)  # tokens with two words, or the start, before them
        later[self.first] = False
        self.later = np.flatnonzero(later)
        triples, self.triple = np.unique(pair[self.later - 1] * start + self.words[self.later],
                                         return_inverse=True)
        self.pair, self.pair_end = pair, np.empty(len(triples), np.int64)
        self.pair_end[self.triple] = pair[self.later]
        self.pair_context, self.third = triples // start, triples % start
        pair_hashes = _mix(np.append(hashes, np.uint64(START_HASH))[self.context], hashes[self.next])
        kept = np.uint64(64 - HASH_BITS)
        self.hashes = [h >> kept for h in (
            hashes, pair_hashes, _mix(pair_hashes[self.pair_context], hashes[self.third]))]

    def counts(self) -> list[np.ndarray]:
        """How often the block's training texts have each sequence, by length."""
        training = np.repeat(~self.held_out, self.lengths)
        return [np.bincount(of[chosen], minlength=len(hashes)).astype(np.uint32)
                for hashes, of, chosen in zip(self.hashes, (self.words, self.pair, self.triple),
                                              (training, training, training[self.later]))]


def _routes(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of hashes by value, and the bounds of each part's range."""
    order = np.argsort(hashes)
    limits = np.array([(part << HASH_BITS) // parts for part in range(parts + 1)], np.uint64)
    return order, np.searchsorted(hashes[order], limits)


def _questions(parts: int):
    """Blocks to one message per part and sequence length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = TextBlock(row)
            for size, (hashes, counts) in enumerate(zip(block.hashes, block.counts()), 1):
                order, bounds = _routes(hashes, parts)
                hashes, counts = hashes[order], counts[order]
                rows = [{"part": part, "size": size, "block": row["block"],
                         "hashes": _pack(np.diff(hashes[a:b], prepend=np.uint64(0))),
                         "counts": _pack(counts[a:b])}
                        for part, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if a < b]
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                    ("part", pa.int32()), ("size", pa.int32()), ("block", pa.int64()),
                    ("hashes", pa.binary()), ("counts", pa.binary())]))
    return run


def _answers(messages: pa.Table) -> pa.Table:
    """The corpus totals of each message's sequences, in the message's order.

    ``distinct`` on one row holds the number of sequences seen in training."""
    hashes = [np.cumsum(_unpack(h.as_py(), np.uint64), dtype=np.uint64) for h in messages["hashes"]]
    counts = np.concatenate([_unpack(c.as_py(), np.uint32) for c in messages["counts"]])
    _, place = np.unique(np.concatenate(hashes), return_inverse=True)
    totals = np.bincount(place, counts).astype(np.uint64)
    answers = np.split(totals[place], np.cumsum([len(h) for h in hashes])[:-1])
    distinct = np.zeros(len(hashes), np.int64)
    distinct[0] = np.count_nonzero(totals)
    return pa.table({"part": messages["part"], "size": messages["size"], "block": messages["block"],
                     "totals": pa.array([_pack(a) for a in answers], pa.binary()),
                     "distinct": pa.array(distinct)})


class BackoffAutomaton:
    """The states and arcs that a block's texts can reach; weights are log10.

    States are numbered: the words, the start of a text, then the pairs.  Word
    ``w`` leads from state ``s`` along the arc with the key s * words + w.  The
    empty context is no numbered state: it has an arc for every word."""

    def __init__(self, block: TextBlock, totals: list[np.ndarray], tokens: int, distinct: int,
                 texts: int, backoff: float = BACKOFF_WEIGHT):
        words, pairs, triples = totals
        self.words = block.start
        chance = (words + 0.5) / (tokens + 0.5 * (distinct + 1))
        seen = np.append(words, texts)  # how often each one-word context was left
        after_one = (pairs + backoff * chance[block.next]) / (seen[block.context] + backoff)
        after_two = ((triples + backoff * after_one[block.pair_end])
                     / (pairs[block.pair_context] + backoff))
        self.empty = np.log10(chance)
        self.failure = np.log10(backoff / (np.concatenate([seen, pairs]) + backoff))
        # A pair fails to its second word; words fail to the empty context.
        self.shorter = np.concatenate([np.full(len(seen), -1), block.next])
        pair_states = len(seen) + np.arange(len(pairs))
        reached = np.where(pairs >= STATE_COUNT, pair_states, block.next)
        one = pairs > 0
        two = (triples > 0) & (pairs[block.pair_context] >= STATE_COUNT)
        self.keys = np.concatenate([  # ascending, closed by a key that no word has
            (block.context * self.words + block.next)[one],
            (pair_states[block.pair_context] * self.words + block.third)[two],
            [np.iinfo(np.int64).max]])
        self.weights = np.log10(np.concatenate([after_one[one], after_two[two]]))
        self.targets = np.concatenate([reached[one], reached[block.pair_end][two]])
        # Each state's first arc, and whether it has several.
        first = np.searchsorted(self.keys, np.arange(len(self.shorter) + 1) * self.words)
        self.first, self.several = first[:-1], np.diff(first) > 1

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next states, and the weights of the arcs taken to them."""
        weight, target = np.zeros(len(state)), word.copy()
        open_ = np.arange(len(state))
        while len(open_):
            key, arc = state * self.words + word, self.first[state]
            several = np.flatnonzero(self.several[state])
            arc[several] = np.searchsorted(self.keys, key[several])
            found = self.keys[arc] == key
            done, arc, missed = open_[found], arc[found], ~found
            weight[done] += self.weights[arc]
            target[done] = self.targets[arc]
            open_, state, word = open_[missed], state[missed], word[missed]
            weight[open_] += self.failure[state]
            state = self.shorter[state]
            if len(state) and state.min() < 0:
                empty, left = state < 0, state >= 0
                weight[open_[empty]] += self.empty[word[empty]]
                open_, state, word = open_[left], state[left], word[left]
        return target, weight

    def read(self, block: TextBlock) -> np.ndarray:
        """The log-probability of each text, all pieces of texts read in step.

        A state knows two words at most, so a piece inside a text starts one
        token early, from the word before that, and ignores that token's weight."""
        pieces = -(-block.lengths // PIECE)
        text = np.repeat(np.arange(len(pieces)), pieces)
        inside = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * PIECE
        at, length = block.first[text] + inside, np.minimum(PIECE, block.lengths[text] - inside)
        order = np.argsort(-length, kind="stable")
        text, inside, at, length = text[order], inside[order], at[order], length[order]
        state = np.full(len(text), block.start)
        later = inside > 0
        state[later] = self.step(block.words[at[later] - 2], block.words[at[later] - 1])[0]
        total = np.zeros(len(text))
        for step in range(length[0]):
            active = np.searchsorted(-length, -step)  # pieces longer than ``step``
            state[:active], weight = self.step(state[:active], block.words[at[:active] + step])
            total[:active] += weight
        return np.bincount(text, total, len(block.lengths))


def _scores(tokens: int, distinct: int, texts: int, backoff: float):
    """Blocks with their answers to one row per document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = TextBlock(row)
            totals = []
            for size, hashes in enumerate(block.hashes, 1):
                answers = sorted((a["part"], a["totals"]) for a in row["answers"] if a["size"] == size)
                own = np.zeros(len(hashes))
                if answers:
                    own[np.argsort(hashes)] = np.concatenate([_unpack(a, np.uint64) for _, a in answers])
                totals.append(own)
            automaton = BackoffAutomaton(block, totals, tokens, distinct, texts, backoff)
            known = (totals[0] > 0)[block.words].astype(np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()), pa.array(row["held_out"], pa.bool_()),
                pa.array(block.lengths), pa.array(np.add.reduceat(known, block.first)),
                pa.array(np.full(len(block.lengths), tokens, np.int64)),
                pa.array(np.add.reduceat(automaton.empty[block.words], block.first)),
                pa.array(automaton.read(block))],
                names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens",
                       "base_score", "score"])
    return run


def score_texts(docs: DataFrame, folds: int = 5, held_out_fold: int = 1,
                backoff: float = BACKOFF_WEIGHT, block_tokens: int = BLOCK_TOKENS,
                part_grams: int = PART_GRAMS) -> DataFrame:
    """The log10 probability of every text, learned outside the held-out fold.

    ``base_score`` is the score without contexts, ``n_known`` the number of
    tokens seen in training.  Null and empty texts consist of their end token.
    Repeated rows count and are returned each time.  Without training texts
    every token is unknown.
    """
    spark = docs.sparkSession
    held_out = id_bucket("doc_id", folds) == held_out_fold
    blocks = persist_table(spark, "lm", docs.select(
        F.col("doc_id").cast("bigint"), held_out.alias("held_out"), "text")
        .mapInArrow(_blocks(block_tokens), BLOCKS))
    size = blocks.agg(F.sum("train_tokens").alias("train"), F.sum("tokens").alias("all"),
                      F.sum(F.size(F.filter("held_out", lambda out: ~out))).alias("texts")).first()
    parts = -(-(size["all"] or 1) // part_grams)
    questions = blocks.mapInArrow(
        _questions(parts), "part int, size int, block bigint, hashes binary, counts binary")
    answers = persist_and_free(spark, "lm", questions.groupBy("part", "size").applyInArrow(
        _answers, "part int, size int, block bigint, totals binary, distinct bigint"))
    distinct = answers.filter("size = 1").agg(F.sum("distinct")).first()[0]
    asked = answers.groupBy("block").agg(F.collect_list(F.struct("part", "size", "totals"))
                                         .alias("answers"))
    return blocks.join(asked, "block").mapInArrow(
        _scores(size["train"] or 0, distinct or 0, size["texts"] or 0, backoff),
        """doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,
           base_score double, score double""")
