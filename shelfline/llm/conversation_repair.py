"""Repairing the structure of conversations with the cheapest edits.

A good conversation is empty, or an optional system turn followed by pairs of a user and an assistant
turn. Each turn becomes one symbol for its role and fault, and each conversation a string of symbols.
Pairs of symbols that are frequent in the whole corpus become rules of a grammar (Re-Pair), so that long
conversations shrink to few symbols. A rule has one min-plus transfer matrix: the cost of the cheapest
edits between each two states of the structure, with the edits as a rope of its parts' ropes. It is
computed once from the matrices of its two parts and serves all conversations.

Conversations are read as sorted streams, so a very long one costs a task time but not memory for its texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from itertools import batched, chain, groupby
from operator import add, itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.tables import batch_of, rows_of, stored

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: One symbol for each fault (none, truncated, blank, duplicate) and role (system, user, assistant, other).
SYMBOLS = "suao" "SUAO" "bcde" "wxyz"
_SPACE = " \t\n\v\f\r"
#: What may follow in each state: at the start, after the system turn, after a user turn, after an assistant turn.
_NEXT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
#: Turns to insert at the end of a conversation in each state.
_MISSING = [0, 2, 1, 0]
_FIRST_RULE = 0xE000  # letters for private use
_PAIRS_A_ROUND = 8

_SEQUENCE = pa.schema([("conv_id", pa.int64()), ("symbols", pa.string()), ("gaps", pa.int64())])
_REPAIR = pa.schema([*_SEQUENCE, ("cost", pa.int64()), ("audit", pa.string())])
_TURN = pa.schema([("conv_id", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])

# A row of a transfer matrix holds, for each state it can lead to, the cost, the place of its edits in the
# alphabetical order of the row, and the edits. All edits of a row treat the same turns and end with the
# last of them, so none is the beginning of another, and the order stays right when more edits follow.
Row = dict[int, tuple[int, int, "str | tuple"]]


def _ranked(found: dict[int, tuple]) -> Row:
    """A matrix row from (cost, sort key, edits) for each state."""
    order = {state: rank for rank, state in enumerate(sorted(found, key=lambda state: found[state][1]))}
    return {state: (cost, order[state], edits) for state, (cost, _, edits) in found.items()}


def _then(row: Row, matrix: list[Row]) -> Row:
    """What a matrix row leads to when the turns of a matrix follow."""
    found: dict[int, tuple] = {}
    for middle, (cost, rank, edits) in row.items():
        for state, (more, next_rank, further) in matrix[middle].items():
            entry = cost + more, (rank, next_rank), (edits, further)
            if state not in found or entry[:2] < found[state][:2]:
                found[state] = entry
    return _ranked(found)


def _symbol_matrix(symbol: str) -> list[Row]:
    """Edits for one turn: insertions before it, then its own edit."""
    fault, role = divmod(SYMBOLS.index(symbol), 4)
    matrix = []
    for start in range(4):
        found: dict[int, tuple] = {}
        state, inserted = start, 0
        while inserted < 4:
            options = [(DELETE, "D", state)]
            if fault < 2:
                options += [(KEEP + TRUNCATED * fault, "K", _NEXT[state][letter]) for letter in SYMBOLS[role] if letter in _NEXT[state]]
                options += [(REROLE + TRUNCATED * fault, "R", _NEXT[state][letter]) for letter in "ua" if letter in _NEXT[state]]
            for cost, edit, end in options:
                edits = "I" * inserted + edit
                entry = cost + INSERT * inserted, edits, edits
                if end not in found or entry < found[end]:
                    found[end] = entry
            state, inserted = _NEXT[state].get("u") or _NEXT[state]["a"], inserted + 1
        matrix.append(_ranked(found))
    return matrix


def _flat(rope: str | tuple) -> str:
    parts, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            left.extend(reversed(part))
    return "".join(parts)


class Grammar:
    """Rules that write two symbols as one, in the order in which they apply."""

    def __init__(self):
        self.rules: list[tuple[str, str]] = []
        self._matrices = {symbol: _symbol_matrix(symbol) for symbol in SYMBOLS}

    def add(self, pair: str) -> None:
        symbol = chr(_FIRST_RULE + len(self.rules))
        self.rules.append((pair, symbol))
        first, second = map(self._matrices.__getitem__, pair)
        self._matrices[symbol] = [_then(row, second) for row in first]

    def compress(self, symbols: str) -> str:
        return reduce(lambda text, rule: text.replace(*rule), self.rules, symbols)

    def cheapest(self, symbols: str) -> tuple[int, str]:
        """Cost and edits of the cheapest repair; of equally cheap ones the first in alphabetical order."""
        row: Row = {0: (0, 0, "")}
        for symbol in self.compress(symbols):
            row = _then(row, self._matrices[symbol])
        cost, _, edits, missing = min((cost + INSERT * _MISSING[state], rank, edits, _MISSING[state]) for state, (cost, rank, edits) in row.items())
        return cost, _flat(edits) + "I" * missing


def learn_grammar(sequences: DataFrame, rounds: int = 6) -> Grammar:
    """Re-Pair over all ``symbols`` of ``sequences``: each round makes rules of the most frequent pairs that share no symbol.

    At most 8 pairs a round reach the driver. Fewer rounds only leave more symbols to a conversation.
    """
    grammar = Grammar()
    distinct = stored(sequences.groupBy("symbols").agg(F.count("*").alias("times")), "distinct-sequences")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for symbols, times in chain.from_iterable(map(rows_of, batches)):
            short = grammar.compress(symbols)
            for pair, own in Counter(map(add, short, short[1:])).items():
                found[pair] += own * times
        yield batch_of(found.items(), pa.schema([("pair", pa.string()), ("times", pa.int64())]))

    for _ in range(rounds):
        pairs = distinct.mapInArrow(count, "pair string, times long").groupBy("pair").agg(F.sum("times").alias("times")).where("times > 1")
        used: set[str] = set()
        for pair, _ in pairs.orderBy(F.desc("times"), "pair").limit(_PAIRS_A_ROUND).collect():
            if not used.intersection(pair):
                grammar.add(pair)
                used.update(pair)
        if not used:
            break
    return grammar


def _order() -> list[Column]:
    """Turns of a conversation by number, those without one first; turns with one number by role and a digest of their text."""
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def _prepared(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text).withColumn("digest", F.unhex(F.md5("text")))


def turn_sequences(turns: DataFrame) -> DataFrame:
    """conv_id, symbols (one for each turn, in order) and gaps (turn numbers missing between the first and the last)."""
    from pyspark.sql import Window

    end = F.rtrim("text", F.lit(_SPACE))
    small = _prepared(turns).select("conv_id", "turn", "role", "digest", (end == "").alias("blank"), (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("truncated"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = F.when(F.col("blank"), 2).when(F.col("repeated"), 3).when(F.col("truncated"), 1).otherwise(0)
    role = F.position(F.substring("role", 1, 1), F.lit("sua"))
    place = 4 * fault + F.when((F.col("role") == "") | (role == 0), 4).otherwise(role)
    placed = small.repartition("conv_id").withColumn("repeated", earlier).sortWithinPartitions("conv_id", *_order())

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for conv, own in groupby(chain.from_iterable(map(rows_of, batches)), itemgetter(0)):
                symbols, first, last, distinct = [], None, None, 0
                for _, turn, symbol in own:
                    symbols.append(symbol)
                    if turn is not None and turn != last:
                        first, last, distinct = turn if first is None else first, turn, distinct + 1
                yield conv, "".join(symbols), last - first + 1 - distinct if distinct else 0

        for rows in batched(found(), 1000):
            yield batch_of(rows, _SEQUENCE)

    return placed.select("conv_id", "turn", F.substring(F.lit(SYMBOLS), place, F.lit(1)).alias("symbol")).mapInArrow(join, "conv_id long, symbols string, gaps long")


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, symbols, gaps, cost and audit: the edits in order, K (keep), R (make it a user or
    assistant turn), D (delete) and I (insert an empty turn).
    """
    sequences = stored(turn_sequences(turns), "sequences")
    grammar = learn_grammar(sequences)

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, str]] = {}
        for batch in batches:
            own = set(batch.column(1).to_pylist())
            known = {symbols: known.get(symbols) or grammar.cheapest(symbols) for symbols in own}
            yield batch_of(((*row, *known[row[1]]) for row in rows_of(batch)), _REPAIR)

    return stored(sequences.mapInArrow(plan, "conv_id long, symbols string, gaps long, cost long, audit string"), "repairs")


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns that the planned repairs leave: conv_id, edit, role and text, each conversation together and in order."""
    plans = repairs.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"), "audit", F.lit(None).cast("binary").alias("digest"), F.lit(0).alias("kind"))
    rows = _prepared(turns).select("conv_id", "turn", "role", F.col("text").alias("audit"), "digest", F.lit(1).alias("kind"))
    placed = plans.union(rows).repartition("conv_id").sortWithinPartitions("conv_id", "kind", *_order())

    def edited(audit: str, own: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
        following = {"s": "user", "u": "assistant", "a": "user"}
        role = "user"  # the role that must come next, but for a system turn at the start
        for edit in audit:
            if edit == "I":
                yield edit, role, ""
            else:
                _, given, text = next(own)
                if edit == "D":
                    continue
                role = given if edit == "K" else role
                yield edit, role, text
            role = following[role[0]]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for conv, own in groupby(chain.from_iterable(map(rows_of, batches)), itemgetter(0)):
                _, _, audit = next(own)
                for turn in edited(audit, own):
                    yield conv, *turn

        for rows in batched(found(), 256):
            yield batch_of(rows, _TURN)

    return placed.select("conv_id", "role", "audit").mapInArrow(repair, "conv_id long, edit string, role string, text string")


def _digests(turns: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation written as lines ``role:text``. Its turns must lie together and in order."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for conv, own in groupby(chain.from_iterable(map(rows_of, batches)), itemgetter(0)):
                total, line_end = sha256(), ""
                for _, _, role, text in own:
                    total.update(f"{line_end}{role}:{text}".encode())
                    line_end = "\n"
                yield conv, total.hexdigest()

        for rows in batched(found(), 1000):
            yield batch_of(rows, pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())]))

    return turns.mapInArrow(digest, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults of each conversation of ``turns`` (conv_id, turn, role, text), its cheapest repair and a digest of the result.

    A turn has at most one fault: it is blank, a duplicate of an earlier turn's role and text, or truncated
    (it does not end with ., ! or ?). Keeping a turn is free, another role costs 2, deleting it 3 and
    inserting an empty one 2; blank and duplicate turns must go, and truncated ones that stay cost 1 more.

    Returns one row for each conv_id of ``conversations``, also where no turn is left: gaps, blank,
    duplicate, truncated, illegal (neighbouring roles that cannot follow each other), cost, audit and
    repaired_sha256. Null roles and texts count as empty, rows without a conv_id are one conversation, and
    turns are ordered by number, those without one first. Other columns are ignored.
    """
    repairs = plan_repairs(turns)
    digests = _digests(repaired_turns(turns, repairs)).withColumnRenamed("conv_id", "digest_of")
    symbols = F.col("symbols")
    count = lambda letters: F.length(symbols) - F.length(F.translate(symbols, letters, ""))
    roles = F.translate(symbols, SYMBOLS, "suao" * 4)
    # each legal step is marked where its second role stands
    legal = F.length(roles) - F.length(F.regexp_replace(roles, "(?<=s)u|(?<=u)a|(?<=a)u", ""))
    numbers = {
        "gaps": F.col("gaps"), "blank": count(SYMBOLS[8:12]), "duplicate": count(SYMBOLS[12:]), "truncated": count(SYMBOLS[4:8]),
        "illegal": F.length(roles) - 1 - legal, "cost": F.col("cost"),
    }
    ids = conversations.select(F.col("conv_id").cast("long")).distinct()
    found = repairs.withColumnRenamed("conv_id", "repair_of")
    return (
        ids.join(found, F.col("conv_id").eqNullSafe(F.col("repair_of")), "left")
        .join(digests, F.col("conv_id").eqNullSafe(F.col("digest_of")), "left")
        .select(
            "conv_id", *(F.coalesce(number.cast("long"), F.lit(0)).alias(name) for name, number in numbers.items()),
            F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(sha256().hexdigest())).alias("repaired_sha256"),
        )
    )
