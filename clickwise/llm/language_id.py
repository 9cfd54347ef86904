"""Language identification by cross-parsing entropy.

For each language a suffix automaton holds every substring of a reference
text.  A new text is parsed from left to right into the longest phrases found
in the reference; the language that needs the fewest phrases, normalised by
text and reference length, wins.

The automaton is stored as one table of next states.  Where no longer match
exists the table already points to the state after restarting with the same
letter, marked as a new phrase, so parsing is one look-up per letter, done for
many pieces of text and all languages at once.
"""

from __future__ import annotations

import functools
import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from clickwise.llm.frames import annotate, id_bucket

# Reference text per language, and of the languages whose automata are in memory
# at a time.
LANGUAGE_CHARS = 40_000
ALL_CHARS = 200_000
LANGUAGE_ROWS = 400
DRAWN = 4  # rows drawn per row wanted
ALPHABET = 64
GAP, OTHER = 0, 1  # anything but letters; letters that the reference lacks
# Where a reference has more letters than numbers, the rare ones share these many.
SHARED = 32
CODE_POINTS = 0x32000  # all letters lie below
# Long texts are parsed in pieces of this many characters side by side.
PIECE = 1_024
NEW_PHRASE = np.int32(1 << 30)
UNDETERMINED = "und"


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """The transitions of the automaton of all substrings; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for code in codes:
        state, at = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and code not in moves[at]:
            moves[at][code] = state
            at = link[at]
        if at >= 0:
            target = moves[at][code]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and moves[at].get(code) == target:
                    moves[at][code] = copy
                    at = link[at]
                link[target] = link[state] = copy
        last = state
    return moves


def parsing_table(codes: list[int], offset: int) -> np.ndarray:
    """Next states (plus ``offset``) per state and letter, with restarts marked."""
    moves = suffix_automaton(codes)
    restart = np.full(ALPHABET, NEW_PHRASE + offset, np.int32)
    for code, state in moves[0].items():
        restart[code] = NEW_PHRASE + offset + state
    table = np.tile(restart, (len(moves), 1))
    for state, row in enumerate(moves):
        table[state, list(row)] = [offset + target for target in row.values()]
    return table


@functools.cache
def letter_table() -> np.ndarray:
    """OTHER per letter, GAP per other code point."""
    return np.array([OTHER if chr(c).isalpha() else GAP for c in range(CODE_POINTS)], np.uint8)


def letters_of(text: str) -> np.ndarray:
    """The code points of a text's letters; runs of other characters are one 0."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    points = np.where(points < CODE_POINTS, points, 0)
    letters = points * letter_table()[points]
    keep = letters != 0
    keep[1:] |= letters[:-1] != 0
    return letters[keep]


def reference_codes(letters: np.ndarray) -> np.ndarray:
    """The number of every code point in a language's own alphabet."""
    table = letter_table().copy()
    found, counts = np.unique(letters[letters > 0], return_counts=True)
    ranked = found[np.argsort(-counts, kind="stable")]
    own = ALPHABET - 2 if len(ranked) <= ALPHABET - 2 else ALPHABET - 2 - SHARED
    table[ranked[:own]] = np.arange(2, 2 + len(ranked[:own]))
    table[ranked[own:]] = ALPHABET - SHARED + ranked[own:] % SHARED
    return table


def language_blocks(references: dict[str, str]) -> list[dict[str, str]]:
    """The references in blocks of at most ALL_CHARS characters; at least one."""
    blocks: list[dict[str, str]] = [{}]
    size = 0
    for language in sorted(references):
        size += len(references[language])
        if blocks[-1] and size > ALL_CHARS:
            blocks.append({})
            size = len(references[language])
        blocks[-1][language] = references[language]
    return blocks


class LanguageModel:
    """Parses texts against the reference text of each language.

    Every language numbers the letters of its own reference, so languages of
    any script keep all their letters."""

    def __init__(self, references: dict[str, str]):
        self.languages = sorted(references)
        tables, self.starts, weights, alphabets = [], [], [], []
        for language in self.languages:
            letters = letters_of(references[language])
            alphabets.append(reference_codes(letters))
            codes = alphabets[-1][letters]
            self.starts.append(sum(map(len, tables)))
            tables.append(parsing_table(codes.tolist(), self.starts[-1]))
            weights.append(math.log(len(codes) + 2))
        self.next = np.concatenate(tables).ravel() if tables else np.zeros(0, np.int32)
        self.weights = np.array(weights)
        self.alphabets = np.array(alphabets)

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases per text and language."""
        pieces = [(len(codes[a:a + PIECE]), number, codes[a:a + PIECE])
                  for number, codes in enumerate(texts) for a in range(0, len(codes), PIECE)]
        pieces.sort(key=lambda p: -p[0])
        lengths = np.array([p[0] for p in pieces])
        letters = np.zeros((PIECE, len(pieces)), np.int32)
        for column, (length, _, codes) in enumerate(pieces):
            letters[:length, column] = codes
        state = np.repeat(np.array(self.starts, np.int32)[:, None], len(pieces), axis=1)
        count = np.ones(state.shape, np.int64)
        for step in range(lengths[0] if len(pieces) else 0):
            active = int(np.searchsorted(-lengths, -step))  # pieces longer than ``step``
            codes = self.alphabets[:, letters[step, :active]]
            found = self.next[state[:, :active] * ALPHABET + codes]
            count[:, :active] += found >= NEW_PHRASE
            state[:, :active] = found & (NEW_PHRASE - 1)
        totals = np.zeros((len(texts), len(self.languages)))
        np.add.at(totals, [p[1] for p in pieces], count.T)
        return totals

    def predict(self, texts: list[str]) -> dict[str, list]:
        """The ``name`` of each text's language, its ``cost`` and that of the ``next`` one."""
        codes = [letters_of(text) for text in texts]
        cost = self.phrases(codes) * self.weights
        found: dict[str, list] = {"cost": [], "name": [], "next": []}
        for row, letters in zip(cost, codes):
            name, costs = UNDETERMINED, [None, None]
            if letters.any() and self.languages:
                order = np.argsort(row, kind="stable")
                name, costs = self.languages[order[0]], [*row[order[:2]].tolist(), None]
            for field, value in zip(found, (costs[0], name, costs[1])):
                found[field].append(value)
        return found


def reference_texts(docs: DataFrame) -> dict[str, str]:
    """Texts of each language up to LANGUAGE_CHARS characters together, in hash
    order of their ids.  At most LANGUAGE_ROWS texts per language are
    considered; of a longer text a passage from a place drawn by its id is."""
    spare = F.greatest(F.length("text") - LANGUAGE_CHARS, F.lit(0))
    start = (F.pmod(F.xxhash64("doc_id"), spare + 1) + 1).cast("int")
    usable = docs.filter(F.col("lang").isNotNull() & (F.length("text") > 0)).select(
        "doc_id", F.substring(F.col("text"), start, F.lit(LANGUAGE_CHARS)).alias("text"), "lang")
    short = usable.withColumn("chars", F.length("text"))
    # A share of each language that holds several times the rows wanted, so
    # that what reaches a language's task does not grow with the corpus.
    counts = short.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "chars", "text")
    chosen = (short.join(F.broadcast(counts), "lang")  # one row per language
              .filter(draw * F.col("rows") < DRAWN * LANGUAGE_ROWS)
              .withColumn("place", F.row_number().over(order))
              .filter(F.col("place") <= LANGUAGE_ROWS)
              .withColumn("total", F.sum("chars").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .filter(F.col("total") <= LANGUAGE_CHARS))
    texts: dict[str, list[str]] = {}
    for row in chosen.orderBy("lang", "place").select("lang", "text").collect():
        texts.setdefault(row["lang"], []).append(row["text"])
    return {language: "\n".join(parts) for language, parts in texts.items()}


def _best_of_blocks(found: list[DataFrame]) -> DataFrame:
    """One row per document from the results of several blocks of languages.

    Repeated rows have equal results in every block, so they are counted and
    given back as often as they came."""
    every = found[0].withColumn("block", F.lit(0))
    for number, frame in enumerate(found[1:], 1):
        every = every.union(frame.withColumn("block", F.lit(number)))
    costs = F.sort_array(F.concat(F.collect_list("language.cost"), F.collect_list("language.next")))
    return (every.groupBy("doc_id", "text_key", "block")
            .agg(F.min("language").alias("language"), F.count(F.lit(1)).alias("rows"))
            .groupBy("doc_id", "text_key")
            .agg(F.min("language").alias("language"), F.get(costs, F.lit(1)).alias("next"),
                 F.min("rows").alias("rows"))
            .select("doc_id", "text_key", F.col("language").withField("next", F.col("next")).alias("language"),
                    F.explode(F.sequence(F.lit(1), F.col("rows"))))
            .select("doc_id", "text_key", "language"))


def identify_languages(docs: DataFrame, folds: int = 4, held_out_fold: int = 2) -> DataFrame:
    """The language of every text, from references outside the held-out fold.

    ``lang_pred`` is one of the learned languages, or ``und`` for null texts,
    texts without a letter, or when nothing could be learned.  ``score`` is
    the share by which the next best language needs more phrases.  Repeated
    rows are each returned.  Many languages are tried in blocks, one pass over
    the texts each, so that a task holds the automata of one block only.
    """
    held_out = id_bucket("doc_id", folds) == held_out_fold
    references = reference_texts(docs.filter(~held_out))

    def parsed(frame: DataFrame, keep: list[str], block: dict[str, str]) -> DataFrame:
        def start():
            model = LanguageModel(block)
            return lambda texts: model.predict([(t or b"").decode("utf-8", "replace") for t in texts])
        return annotate(frame, "text", keep, "language", kind, start)

    # The cost comes first: the smallest struct is the best language.
    kind = StructType([StructField("cost", DoubleType()), StructField("name", StringType()),
                       StructField("next", DoubleType())])
    blocks = language_blocks(references)
    if len(blocks) == 1:
        found = parsed(docs, ["doc_id"], blocks[0])
    else:
        keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
        found = _best_of_blocks([parsed(keyed, ["doc_id", "text_key"], block) for block in blocks])
    cost, following = F.col("language.cost"), F.col("language.next")
    score = F.when(cost.isNull(), 0.0).when(following.isNull(), 1.0).otherwise(1 - cost / following)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.name").alias("lang_pred"),
                        score.alias("score"))
