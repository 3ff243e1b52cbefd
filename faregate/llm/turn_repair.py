"""Repair the structure of logged conversations by the cheapest edits.

A sound conversation may start with a system turn and then alternates between user and assistant,
ending with the assistant. Each turn is reduced to a symbol: its role and its first fault. What
the rest of a conversation costs depends only on the symbols from here to its end, so the symbol
sequences of all conversations form one word graph that they share from the end backwards. Two
endings are the same node if they cost the same from every grammar state, apart from a constant,
and begin with the same edits. That keeps the graph at a few dozen nodes for any corpus. The cost
to go and the best edit are worked out once for each node and state; a conversation only looks
them up, with one byte of memory for each turn.

All turns of a conversation pass through one task in order, because its fingerprint is a running
hash over them. They are sorted on disk and streamed, never collected.
"""

import functools
import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.window import Window

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1

SPACES = " \t\n\u000b\f\r"
# Codes of a turn's first fault and of its role; a symbol is 4 * fault + role.
FAULTS = ("none", "blank", "duplicate", "truncated")
ROLES = "sua"
# Grammar states: nothing yet, after the system turn, after a user, after an assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_FOLLOWS = {(_START, 0): _SYSTEM, (_START, 1): _USER, (_SYSTEM, 1): _USER, (_ASSISTANT, 1): _USER, (_USER, 2): _ASSISTANT}
# State after the turn that is due, and that turn's role.
_DUE = {_START: (_USER, "user"), _SYSTEM: (_USER, "user"), _ASSISTANT: (_USER, "user"), _USER: (_ASSISTANT, "assistant")}
_NEVER = 1 << 20


class EndingGraph:
    """Nodes for the endings of symbol sequences, made when a conversation first needs them."""

    def __init__(self):
        self.nodes: dict[tuple, int] = {}
        self.costs: list[tuple] = []
        self.edits: list[tuple] = []
        self.links: dict[tuple[int, int], int] = {}
        self.end = self._node([(0 if state in (_START, _ASSISTANT) else _NEVER, "") for state in range(4)])

    def _node(self, ways: list[tuple[int, str]]) -> int:
        """The node with these costs and first edits by state, after allowing insertions before them."""
        for _ in range(3):
            ways = [min(way, (COSTS[INSERT] + ways[_DUE[state][0]][0], INSERT)) for state, way in enumerate(ways)]
        least = min(cost for cost, _ in ways)
        key = tuple((cost - least, edit) for cost, edit in ways)
        if key not in self.nodes:
            self.nodes[key] = len(self.nodes)
            self.costs.append(tuple(cost for cost, _ in key))
            self.edits.append(tuple(edit for _, edit in key))
        return self.nodes[key]

    def before(self, symbol: int, rest: int) -> int:
        """The node of an ending that begins with `symbol` and goes on with the node `rest`."""
        if (symbol, rest) not in self.links:
            self.links[symbol, rest] = self._before(symbol, rest)
        return self.links[symbol, rest]

    def _before(self, symbol: int, rest: int) -> int:
        fault, role = divmod(symbol, 4)
        to_go, extra = self.costs[rest], TRUNCATED_COST if FAULTS[fault] == "truncated" else 0
        ways = []
        for state in range(4):
            options = [(COSTS[DELETE] + to_go[state], DELETE)]
            if FAULTS[fault] in ("none", "truncated"):
                options.append((COSTS[REROLE] + extra + to_go[_DUE[state][0]], REROLE))
                if (state, role) in _FOLLOWS:
                    options.append((extra + to_go[_FOLLOWS[state, role]], KEEP))
            ways.append(min(options))  # of equal costs, the edit that comes first in ASCII
        return self._node(ways)

    def path(self, symbols: bytes) -> bytearray:
        """The node at each symbol, found from the last one to the first."""
        nodes, node = bytearray(len(symbols)), self.end
        for i in range(len(symbols) - 1, -1, -1):
            node = nodes[i] = self.before(symbols[i], node)
        return nodes


@functools.cache
def ending_graph() -> EndingGraph:
    """The graph that all conversations of a Python worker share."""
    return EndingGraph()


class _Repair:
    """One conversation: first the symbols of all its turns, then the turns themselves, both in order."""

    def __init__(self, graph: EndingGraph, conversation):
        self.graph, self.conversation = graph, conversation
        self.symbols, self.nodes = bytearray(), None
        self.first_turn = self.last_turn = None
        self.distinct_turns = self.illegal = self.cost = self.at = 0
        self.state, self.audit, self.fingerprint, self.fresh = _START, [], hashlib.sha256(), True

    def note(self, symbol: int, turn) -> None:
        if self.symbols and (self.symbols[-1] & 3, symbol & 3) not in ((0, 1), (1, 2), (2, 1)):
            self.illegal += 1
        self.symbols.append(symbol)
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.distinct_turns = turn, self.distinct_turns + 1

    def _emit(self, edit: str, role: str, text: str):
        if edit != DELETE:
            self.fingerprint.update(f"{'' if self.fresh else chr(10)}{role}:{text}".encode())
            self.fresh = False
        self.cost += COSTS[edit]
        self.audit.append(edit)
        return self.conversation, len(self.audit), edit, role, text

    def _insertions(self, node: int):
        while self.graph.edits[node][self.state] == INSERT:
            self.state, role = _DUE[self.state]
            yield self._emit(INSERT, role, "")

    def edit(self, role: str, text: str):
        """The edits for the next turn: insertions before it, then its own."""
        if self.nodes is None:
            self.nodes = self.graph.path(self.symbols)
        node, symbol = self.nodes[self.at], self.symbols[self.at]
        self.at += 1
        yield from self._insertions(node)
        edit = self.graph.edits[node][self.state]
        if edit == KEEP:
            self.state = _FOLLOWS[self.state, symbol & 3]
        elif edit == REROLE:
            self.state, role = _DUE[self.state]
        if edit != DELETE and FAULTS[symbol >> 2] == "truncated":
            self.cost += TRUNCATED_COST
        yield self._emit(edit, role, text)

    def finish(self):
        yield from self._insertions(self.graph.end)

    def report(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.distinct_turns if self.distinct_turns else 0
        counts = [sum(self.symbols.count(4 * fault + role) for role in range(4)) for fault in (1, 2, 3)]
        return self.conversation, gaps, *counts, self.illegal, self.cost, "".join(self.audit), self.fingerprint.hexdigest()


def _in_order(turns: DataFrame) -> DataFrame:
    """All turns twice, by conversation: first their symbols, then their roles and texts, each in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text")).repartition("conv_id")
    same = Window.partitionBy("conv_id", F.xxhash64(F.lit(1), "role", F.lit(0), "text"), F.xxhash64(F.lit(2), "text", F.lit(0), "role")).orderBy("turn")
    trimmed = F.rtrim(F.col("text"), F.lit(SPACES))
    fault = (
        F.when(trimmed == "", 1)
        .when(F.row_number().over(same) > 1, 2)
        .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), 3)
        .otherwise(0)
    )
    initial = F.substring("role", 1, 1)
    code = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    rows = rows.withColumn("symbol", (4 * fault + code).cast("int"))
    # The second copy of a turn has no symbol and the first one no text.
    rows = rows.withColumn("with_text", F.explode(F.array(F.lit(False), F.lit(True))))
    rows = rows.sortWithinPartitions("conv_id", "with_text", "turn", "role", "text", "symbol")
    return rows.select("conv_id", "with_text", "turn", "symbol", "role", F.when(F.col("with_text"), F.col("text")).alias("text"))


def _repairs(batches):
    """Yield (repair, edits of one turn or of the end, whether the conversation has ended)."""
    graph, now = ending_graph(), None
    for batch in batches:
        for conversation, with_text, turn, symbol, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if now is None or now.conversation != conversation:
                if now is not None:
                    yield now, now.finish(), True
                now = _Repair(graph, conversation)
            if with_text:
                yield now, now.edit(role, text), False
            else:
                now.note(symbol, turn)
    if now is not None:
        yield now, now.finish(), True


def _chunks(rows, schema: pa.Schema, size: int = 4096, characters: int = 1 << 24):
    """Record batches of at most `size` rows and about `characters` of text."""
    kept, length = [], 0
    for row in rows:
        kept.append(row)
        length += len(row[-1]) + len(row[-2])
        if len(kept) == size or length > characters:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*kept), schema)], schema=schema)
            kept, length = [], 0
    if kept:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*kept), schema)], schema=schema)


def _run(turns: DataFrame, produce, columns: str) -> DataFrame:
    rows = _in_order(turns)
    spark = turns.sparkSession
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {columns}"
    arrow = to_arrow_schema(spark.createDataFrame([], schema).schema)
    return rows.mapInArrow(lambda batches: _chunks(produce(_repairs(batches)), arrow), schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every edit that repairs the conversations: (conv_id, step, edit, role, text).

    `turns` has conv_id, turn, role and text; other columns are ignored. Turns are ordered by turn
    (nulls first), then role and text; null roles and texts count as empty, and turns without a
    conv_id as one conversation. Edits are K (keep), R (set the role that is due), D (delete) and
    I (insert an empty turn); the rows other than D, in the order of `step`, are the repaired
    conversation. Blank turns and repetitions of an earlier turn are always deleted.
    """

    def produce(repairs):
        for _, edits, _ in repairs:
            yield from edits

    return _run(turns, produce, "step long, edit string, role string, text string")


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation with its faults, the cost of its repair, the edits and a fingerprint.

    Counts: gaps (turn numbers missing between the first and the last), blank, duplicate and
    truncated turns (each by its first fault), illegal (neighbours whose roles may not follow each
    other). `cost` is the least possible, `audit` has the letters of the edits, of equally cheap
    ones those that come first in ASCII. `repaired_sha256` is the hash of the repaired turns as
    `role:text` lines. See `repaired_turns` for the order of turns and for nulls.
    """

    def produce(repairs):
        for repair, edits, ended in repairs:
            for _ in edits:
                pass
            if ended:
                yield repair.report()

    counts = ", ".join(f"{name} long" for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return _run(turns, produce, f"{counts}, audit string, repaired_sha256 string")
