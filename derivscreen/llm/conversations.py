"""Repair of the turn structure of conversations, at the least cost.

A sound conversation is an optional system turn followed by pairs of a user
and an assistant turn, or is empty. Logged ones miss turns, repeat them, break
off or name the wrong role. The repair edits them at the least total cost:

    K  keep a turn                                     0
    R  rerole it to user or assistant                  3
    D  delete it                                       4   (blank and repeated turns have to go)
    I  insert a turn without text                      3
    a truncated turn that stays costs another          3

Method. A turn counts by its symbol only: the initial of its role and its
fault. Equal consecutive symbols form a run. A symbol is a min-plus matrix
over four states (nothing yet, after the system, user or assistant turn), and
a run is advanced through cached powers of two of it. The edits are then
unrolled block by block, the least letter first wherever costs are equal.

Rows are range-partitioned by conversation and turn, so a conversation of any
length is spread over tasks. Only the first and last conversation of a
partition can go on in another one. Their matrices, two small rows per
partition, tell every part which state it starts in and what follows costs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from derivscreen.session import run_folder

SPACES = " \t\n\x0b\f\r"
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
REROLE, DELETE, INSERT, BROKEN_OFF = 3, 4, 3, 3

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
NEXT_TURN = (USER, USER, ASSISTANT, USER)  # the turn that an insertion or a new role gives in each state
ROLE_OF = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
STATE_OF_INITIAL = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
SOUND_NEIGHBOURS = ("su", "ua", "au")
NEVER = 1 << 40
PIECE_CHARS = 1 << 20

Vector = tuple[int, ...]
Matrix = tuple[Vector, ...]
Symbol = tuple[int | None, int]  # state that keeping the turn leads to, fault
Edits = tuple[str, int, int]  # letters, state after them, cost


def _advance(matrix: Matrix, after: Vector) -> Vector:
    return tuple(min(step + rest for step, rest in zip(row, after, strict=True)) for row in matrix)


def _chain(first: Matrix, second: Matrix) -> Matrix:
    columns = [_advance(first, column) for column in zip(*second, strict=True)]
    return tuple(zip(*columns, strict=True))


def _level(costs: Vector) -> Vector:
    """Costs above the least of them: only differences decide, and few of those occur."""
    return tuple(cost - min(costs) for cost in costs)


UNCHANGED: Matrix = tuple(tuple(0 if a == b else NEVER for b in STATES) for a in STATES)
_INSERTED = tuple(tuple(min(UNCHANGED[a][b], INSERT if NEXT_TURN[a] == b else NEVER) for b in STATES) for a in STATES)
INSERTIONS = _chain(_INSERTED, _INSERTED)
# Cost of ending in each state: nothing at all or a complete pair ends a conversation.
AT_END = _advance(INSERTIONS, (0, NEVER, NEVER, 0))


def _turn_edits(symbol: Symbol, state: int) -> list[tuple[str, int, int]]:
    """Edits that use up one turn, by letter: (letter, cost, next state)."""
    kept_as, fault = symbol
    edits = [("D", DELETE, state)]
    if fault in (SOUND, TRUNCATED):
        extra = BROKEN_OFF if fault == TRUNCATED else 0
        if kept_as == NEXT_TURN[state] or (kept_as == SYSTEM and state == START):
            edits.append(("K", extra, kept_as))
        edits.append(("R", REROLE + extra, NEXT_TURN[state]))
    return edits


@cache
def _power(symbol: Symbol, exponent: int) -> Matrix:
    """Least costs between states over ``2 ** exponent`` turns of one symbol."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return _chain(half, half)
    turn = [[NEVER] * 4 for _ in STATES]
    for state in STATES:
        for _, cost, to in _turn_edits(symbol, state):
            turn[state][to] = min(turn[state][to], cost)
    return _chain(INSERTIONS, tuple(map(tuple, turn)))


@lru_cache(maxsize=1 << 14)
def _unrolled(symbol: Symbol, exponent: int, state: int, after: Vector) -> Edits:
    """Edits of ``2 ** exponent`` turns of one symbol, given the costs of what follows in each state."""
    if exponent:
        middle = _level(_advance(_power(symbol, exponent - 1), after))
        first, between, cost = _unrolled(symbol, exponent - 1, state, middle)
        second, last, more = _unrolled(symbol, exponent - 1, between, after)
        return first + second, last, cost + more
    before = _advance(_power(symbol, 0), after)
    letters, spent = "", 0
    while True:
        options = [(letter, cost, to, cost + after[to]) for letter, cost, to in _turn_edits(symbol, state)]
        options.append(("I", INSERT, NEXT_TURN[state], INSERT + before[NEXT_TURN[state]]))
        letter, cost, state, _ = min(option for option in options if option[3] == before[state])
        letters, spent = letters + letter, spent + cost
        if letter != "I":
            return letters, state, spent


def _blocks(symbols: list[Symbol]) -> list[tuple[Symbol, int]]:
    """Runs of equal symbols, cut into blocks whose lengths are powers of two (given by exponent)."""
    runs = ((symbol, sum(1 for _ in run)) for symbol, run in groupby(symbols))
    return [(symbol, k) for symbol, n in runs for k in range(n.bit_length()) if n >> k & 1]


def cheapest_edits(symbols: list[Symbol], state: int = START, after: Vector = AT_END) -> Edits:
    """The cheapest edits of consecutive turns, of equally cheap ones those with the least letters."""
    blocks = _blocks(symbols)
    costs = [_level(after)]
    for symbol, exponent in reversed(blocks):
        costs.append(_level(_advance(_power(symbol, exponent), costs[-1])))
    letters, total = [], 0
    for (symbol, exponent), rest in zip(blocks, reversed(costs[:-1]), strict=True):
        piece, state, cost = _unrolled(symbol, exponent, state, rest)
        letters.append(piece)
        total += cost
    return "".join(letters), state, total


def closing_insertions(state: int) -> str:
    """Insertions that complete a conversation whose turns end in ``state``."""
    return "I" * (AT_END[state] // INSERT)


class Part(NamedTuple):
    """Consecutive turns of one conversation within one partition."""

    conv_id: int | None
    partition: int
    turns: list[int | None]
    roles: list[str]
    texts: list[str] | None
    faults: list[int]

    @property
    def symbols(self) -> list[Symbol]:
        kept_as = [STATE_OF_INITIAL.get(role[:1]) for role in self.roles]
        return [(None, BLANK) if f > TRUNCATED else (k, f) for k, f in zip(kept_as, self.faults, strict=True)]


class Place(NamedTuple):
    """What a part has to know of the parts before and after it; ``follows`` and ``goes_on`` say whether there are any."""

    state: int = START
    after: Vector = AT_END
    follows: bool = False
    goes_on: bool = False
    last_turn: int | None = None
    last_initial: str = ""


Places = dict[tuple[int, int | None], Place]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Part]:
    held: list[pa.RecordBatch] = []

    def part() -> Part:
        rows = pa.Table.from_batches(held).to_pydict()
        faults = rows["fault"]
        for i in np.flatnonzero(rows["repeated"]):
            # Equal rows of one turn lie side by side: all but the first repeat it.
            same = i and all(rows[name][i] == rows[name][i - 1] for name in ("turn", "role", "text"))
            if same and faults[i] != BLANK:
                faults[i] = DUPLICATE
        return Part(rows["conv_id"][0], rows["partition"][0], rows["turn"], rows["role"], rows["text"], faults)

    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("conv_id")
        values, missing = ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)
        changes = np.flatnonzero((values[1:] != values[:-1]) | (missing[1:] != missing[:-1])) + 1
        for start, end in pairwise([0, *changes.tolist(), len(ids)]):
            if held and held[-1].column("conv_id")[0] != ids[start]:
                yield part()
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield part()


OUTER_SCHEMA = "partition int, place int, conv_id long, last_turn long, last_initial string, costs array<long>"


def _outer_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last part of a partition with their least costs between states."""
    first = last = None
    for part in _parts(batches):
        first, last = first or part, part
    rows = []
    for place, part in enumerate([first] if first is last else [first, last]):
        if part:
            costs = UNCHANGED
            for symbol, exponent in _blocks(part.symbols):
                costs = _chain(costs, _power(symbol, exponent))
            flat = [cost for row in costs for cost in row]
            rows.append((part.partition, place, part.conv_id, part.turns[-1], part.roles[-1][:1], flat))
    names = ["partition", "place", "conv_id", "last_turn", "last_initial", "costs"]
    types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64())]
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


ENDS_TYPES = pa.schema({"partition": pa.int64(), "conv_id": pa.int64(), "ends": pa.list_(pa.int64())})


def _end_states(places: Places) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For parts of ``places``, the state that each possible first state leads to."""

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            place = places.get((part.partition, part.conv_id))
            if place:
                states = [cheapest_edits(part.symbols, state, place.after)[1] for state in STATES]
                row = {"partition": part.partition, "conv_id": part.conv_id, "ends": states}
                yield pa.RecordBatch.from_pylist([row], ENDS_TYPES)

    return ends


def _places(turns: DataFrame) -> Places:
    """Places of all parts of conversations that lie in several partitions (two per partition at most)."""
    outer = sorted(turns.mapInArrow(_outer_parts, OUTER_SCHEMA).collect(), key=lambda row: (row.partition, row.place))
    spread: list[list] = []
    for row in outer:
        if spread and spread[-1][-1].conv_id == row.conv_id and spread[-1][-1].partition != row.partition:
            spread[-1].append(row)
        else:
            spread.append([row])
    spread = [parts for parts in spread if len(parts) > 1]
    places: Places = {}
    for parts in spread:
        after = AT_END
        for i in range(len(parts) - 1, -1, -1):
            before = (parts[i - 1].last_turn, parts[i - 1].last_initial) if i else (None, "")
            places[parts[i].partition, parts[i].conv_id] = Place(START, after, i > 0, i < len(parts) - 1, *before)
            costs = parts[i].costs
            after = _level(_advance(tuple(tuple(costs[4 * s : 4 * s + 4]) for s in STATES), after))
    if places:
        found = turns.mapInArrow(_end_states(places), "partition long, conv_id long, ends array<long>").collect()
        ends = {(row.partition, row.conv_id): row.ends for row in found}
        for parts in spread:
            state = START
            for key in ((part.partition, part.conv_id) for part in parts):
                places[key] = places[key]._replace(state=state)
                state = ends[key][state]
    return places


def _repaired_turns(part: Part, letters: str, state: int) -> Iterator[str]:
    """``role:text`` of every turn that the edits leave."""
    at = 0
    for letter in letters:
        if letter == "I":
            state = NEXT_TURN[state]
            yield f"{ROLE_OF[state]}:"
            continue
        role, text = part.roles[at], part.texts[at]
        at += 1
        if letter == "D":
            continue
        state = STATE_OF_INITIAL[role[:1]] if letter == "K" else NEXT_TURN[state]
        yield f"{role if letter == 'K' else ROLE_OF[state]}:{text}"


REPAIR_SCHEMA = (
    "conv_id long, partition int, piece_no int, first_turn long, last_turn long, turns long, blank long, "
    "duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string, piece string"
)
_REPAIR_TYPES = [pa.int64(), pa.int32(), pa.int32(), *[pa.int64()] * 8, *[pa.string()] * 3]
_REPAIR_NAMES = [field.split()[0] for field in REPAIR_SCHEMA.split(", ")]


def _repair_rows(part: Part, place: Place) -> Iterator[tuple]:
    """One row of counts and edits; a part of a larger conversation is followed by its text in pieces to be hashed."""
    letters, state, cost = cheapest_edits(part.symbols, place.state, place.after)
    if not place.goes_on:
        letters, cost = letters + closing_insertions(state), cost + AT_END[state]
    numbered = [turn for turn in part.turns if turn is not None]
    new_turns = len(set(numbered)) - (place.follows and place.last_turn in numbered[:1])
    initials = [role[:1] for role in part.roles]
    pairs = pairwise([place.last_initial, *initials] if place.follows else initials)
    illegal = sum(a + b not in SOUND_NEIGHBOURS for a, b in pairs)
    counts = [part.faults.count(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)]
    whole = not (place.follows or place.goes_on)
    repaired = _repaired_turns(part, letters, place.state)
    digest = hashlib.sha256("\n".join(repaired).encode()).hexdigest() if whole else None
    ends = (numbered[0], numbered[-1]) if numbered else (None, None)
    yield part.conv_id, part.partition, None, *ends, new_turns, *counts, illegal, cost, letters, digest, None
    if whole:
        return
    held, size, number = [], 0, 0
    for turn in repaired:
        held.append("\n" + turn)
        size += len(held[-1])
        if size >= PIECE_CHARS:
            yield part.conv_id, part.partition, number, *[None] * 10, "".join(held)
            held, size, number = [], 0, number + 1
    yield part.conv_id, part.partition, number, *[None] * 10, "".join(held)


def _repair(places: Places) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, _REPAIR_TYPES, strict=True)], _REPAIR_NAMES
        )

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for part in _parts(batches):
            for row in _repair_rows(part, places.get((part.partition, part.conv_id), Place())):
                rows.append(row)
                if len(rows) >= 1000 or row[-1]:
                    yield batch(rows)
                    rows = []
        if rows:
            yield batch(rows)

    return repair


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 per conversation of its consecutive pieces, without the line break that begins the first."""
    conv_id, running, begun = None, None, False
    done = []
    for batch in batches:
        for key, piece in zip(batch.column("conv_id").to_pylist(), batch.column("piece").to_pylist(), strict=True):
            if running is None or key != conv_id:
                if running is not None:
                    done.append({"conv_id": conv_id, "joined_sha256": running.hexdigest()})
                conv_id, running, begun = key, hashlib.sha256(), False
            running.update((piece if begun else piece[1:]).encode())
            begun |= bool(piece)
    if running is not None:
        done.append({"conv_id": conv_id, "joined_sha256": running.hexdigest()})
        yield pa.RecordBatch.from_pylist(done, pa.schema({"conv_id": pa.int64(), "joined_sha256": pa.string()}))


def _ordered_turns(rows: DataFrame) -> DataFrame:
    """Turns with their faults, sorted over all partitions and written to the checkpoint folder."""
    turns = rows.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    said = ["conv_id", "role", F.md5("text").alias("said")]
    order = F.coalesce("turn", F.lit(-(2**63)))
    repeats = turns.groupBy(*said).agg(F.min(order).alias("first_said"), F.count("*").alias("n")).where("n > 1")
    # Read back from files, the repeats have a known size, by which Spark chooses how to join them.
    folder = run_folder(rows.sparkSession, "repeated-turns")
    repeats.write.parquet(folder)
    repeats = rows.sparkSession.read.parquet(folder).select(
        F.col("conv_id").alias("of"), F.col("role").alias("by"), "said", "first_said"
    )
    same = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("role") == F.col("by")) & (F.md5("text") == F.col("said"))
    body = F.rtrim("text", F.lit(SPACES))
    fault = (
        F.when(body == "", BLANK)
        .when(order > F.col("first_said"), DUPLICATE)
        .when(~F.right(body, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
        .otherwise(SOUND)
    )
    faulty = turns.join(repeats, same, "left").select(
        "conv_id", "turn", "role", "text", fault.alias("fault"), F.isnotnull("first_said").alias("repeated")
    )
    return (
        faulty.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(32)))
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .withColumn("partition", F.spark_partition_id())
        .checkpoint()
    )


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``rows(conv_id, turn, role, text)``: its faults, the cheapest repair and a digest.

    ``gaps`` counts turn numbers that are missing between the first and last;
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first
    fault; ``illegal`` counts neighbours whose roles may not follow each
    other. ``audit`` lists the edits by letter, ``cost`` is their cost, and
    ``repaired_sha256`` is the digest of the repaired turns as ``role:text``
    lines.

    Turns are taken by number, those without one first, those with equal
    numbers by role and text. A null role or text counts as one space, which
    makes the turn blank. A null ``conv_id`` is a conversation like any other.
    An empty table gives an empty result; other columns are not read. The
    digest of a conversation is one chain over its whole text, so a single
    task streams through the repaired text of each conversation that fills
    more than a partition; everything else is spread.
    """
    turns = _ordered_turns(rows)
    parts = turns.mapInArrow(_repair(_places(turns)), REPAIR_SCHEMA).checkpoint()
    hashed = (
        parts.where("piece_no IS NOT NULL")
        .select("conv_id", "partition", "piece_no", "piece")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "partition", "piece_no")
        .mapInArrow(_hash_pieces, "conv_id long, joined_sha256 string")
        .select(F.col("conv_id").alias("of"), "joined_sha256")
    )
    in_order = F.array_sort(F.collect_list(F.struct("partition", "audit")))
    totals = [F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated", "illegal", "cost")]
    span = F.max("last_turn") - F.min("first_turn") + 1 - F.sum("turns")
    found = (
        parts.where("piece_no IS NULL")
        .groupBy("conv_id")
        .agg(
            F.coalesce(span, F.lit(0)).alias("gaps"),
            *totals,
            F.array_join(F.transform(in_order, lambda part: part["audit"]), "").alias("audit"),
            F.max("repaired_sha256").alias("repaired_sha256"),
        )
    )
    # At most one conversation per partition border has its digest in the second table.
    return found.join(F.broadcast(hashed), F.col("conv_id").eqNullSafe(F.col("of")), "left").select(
        "conv_id", "gaps", *(name for name in found.columns[2:-1]), F.coalesce("repaired_sha256", "joined_sha256").alias("repaired_sha256")
    )
