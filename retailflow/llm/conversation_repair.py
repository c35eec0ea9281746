"""Cheapest repairs of conversations, by a Viterbi search whose decided part leaves memory.

A conversation should have turns in the order ``(system? (user assistant)+)?``.  Each turn is
kept, given another role or deleted, and turns without text may be inserted.  Edits have costs,
and of equally cheap repairs the one whose edit letters come first in ASCII order wins.

The search keeps one survivor for each state of the role order: the best way to get there.  A
survivor is a node of a tree of back pointers that counts its references.  Once all survivors
descend from one node, the edits up to it are decided, come out and are forgotten.  Equally cheap
survivors are told apart by their whole undecided parts.

Conversations are sorted over all partitions, so a long one may lie in several.  For the parts at
the edges of a partition the search first runs from every state; the results, a few numbers a
partition, are chained in order and tell where each part begins and ends.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from itertools import product

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from retailflow.llm.rows import whole_text
from retailflow.llm.storage import stored

#: Edits by letter.
KEEP, GIVE_ROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, GIVE_ROLE: 2, DELETE: 3, INSERT: 2}
#: A turn that stays although its end is missing costs so much more.
TRUNCATED_COST = 1
ROLES = {"u": "user", "a": "assistant"}

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The role that a new or changed turn must have in each state.
DUE = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
#: Inserted turns that a conversation needs at its end.
ENDING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
#: What going on from the second state costs more than from the first, at most: a survivor that is
#: more expensive than another by more than this can't win.
DETOUR = {(SYSTEM, START): 0, (USER, START): 2, (ASSISTANT, START): 0, (START, SYSTEM): 4, (USER, SYSTEM): 2, (ASSISTANT, SYSTEM): 4,
          (START, USER): 5, (SYSTEM, USER): 2, (ASSISTANT, USER): 2, (START, ASSISTANT): 3, (SYSTEM, ASSISTANT): 0, (USER, ASSISTANT): 2}

#: Turns are handled by what matters for edits: the first letter of the role and the fault.
Kind = tuple[str | None, str | None]


def after(state: int | None, edits: str, role: str | None) -> int | None:
    """The state after edits of a turn with this role letter, None if they are not allowed."""
    for edit in edits:
        if edit != DELETE:
            state = NEXT.get((state, role if edit == KEEP else DUE.get(state)))
    return state


def edit_cost(edits: str, fault: str | None) -> int:
    cost = sum(COSTS[x] for x in edits)
    return cost + TRUNCATED_COST if fault == "truncated" and DELETE not in edits else cost


def turn_edits(kind: Kind, known: dict = {}) -> list[tuple[int, int, int, str]]:
    """The ways past a turn: (from state, to state, cost, edits), the best for each two states.

    Turns are inserted before the turn, so edits of one turn never begin with those of another way.
    """
    if kind not in known:
        role, fault = kind
        last = [DELETE] if fault in ("blank", "duplicate") else [KEEP, GIVE_ROLE, DELETE]
        best: dict = {}
        for state, inserted, edit in product(range(4), ("", "I", "II"), last):
            edits = inserted + edit
            to = after(state, edits, role)
            if to is not None:
                way = (edit_cost(edits, fault), edits)
                best[state, to] = min(way, best.get((state, to), way))
        known[kind] = [(a, b, *way) for (a, b), way in best.items()]
    return known[kind]


class Node:
    """A way to get past one turn: its edits, and the ways that go on from it."""

    __slots__ = ("before", "edits", "further")

    def __init__(self, before: Node | None, edits: str) -> None:
        self.before, self.edits, self.further = before, edits, []


def first_of(a: Node, b: Node) -> bool:
    """Whether the undecided edits of ``a`` come before those of ``b``; both cover the same turns."""
    while a.before is not b.before:
        a, b = a.before, b.before
    return a.edits < b.edits


class Search:
    """The survivors after the turns so far, by state, as (cost, node)."""

    def __init__(self, state: int = START) -> None:
        self.root = Node(None, "")
        self.survivors = {state: (0, self.root)}

    def add(self, kind: Kind) -> list[str]:
        """Go past a turn; returns the edits of all turns that this decides, in order."""
        best: dict[int, tuple[int, Node, str]] = {}
        for state, to, cost, edits in turn_edits(kind):
            if state not in self.survivors:
                continue
            cost, before = cost + self.survivors[state][0], self.survivors[state][1]
            held = best.get(to)
            if held is None or cost < held[0] or cost == held[0] and (
                    edits < held[2] if before is held[1] else first_of(before, held[1])):
                best[to] = (cost, before, edits)
        left = [node for _, node in self.survivors.values()]
        self.survivors = {}
        for state, (cost, before, edits) in best.items():
            if all(cost <= other[0] + DETOUR.get((state, to), 0) for to, other in best.items()):
                node = Node(before, edits)
                before.further.append(node)
                self.survivors[state] = (cost, node)
        for node in left:
            while not node.further and node.before:
                node.before.further.remove(node)
                node = node.before
        return self.decided()

    def decided(self) -> list[str]:
        out = []
        while len(self.root.further) == 1:
            self.root = self.root.further[0]
            self.root.before = None
            out.append(self.root.edits)
        return out

    def ranked(self) -> dict[int, tuple[int, int]]:
        """Cost and place in the order of edit letters, by state."""
        return {state: (cost, sum(other is not node and first_of(other, node) for _, other in self.survivors.values()))
                for state, (cost, node) in self.survivors.items()}

    def end(self, state: int | None = None) -> tuple[list[str], str]:
        """Decide all that is left: edits by turn, and turns inserted at the end.

        state: where the conversation goes on from; without one it ends here.
        """
        inserted = ""
        if state is None:
            state = best_ending(self.ranked())
            inserted = ENDING[state]
        node, out = self.survivors[state][1], []
        while node is not self.root:
            out.append(node.edits)
            node = node.before
        return out[::-1], inserted


def best_ending(ranked: dict[int, tuple[int, int]]) -> int:
    """The state from which a conversation ends best."""
    return min(ranked, key=lambda x: (ranked[x][0] + edit_cost(ENDING[x], None), ranked[x][1]))


def fault_of(turn: dict, before: dict) -> str | None:
    """The fault of a turn; it is a duplicate if an equal one comes right before it."""
    if turn["fault"] != "blank" and turn["wording"] is not None and turn["wording"] == before.get("wording"):
        return "duplicate"
    return turn["fault"]


def turns_of(batch: pa.RecordBatch) -> list[dict]:
    return batch.select(["conv", "turn", "letter", "fault", "wording"]).to_pylist()


PART = "slice int, conv string, ways array<array<bigint>>, letter string, wording binary"


def edge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last conversation of a partition: ways from state to state, and the last turn.

    Only the first one may have begun earlier, so the others are searched from their start alone.
    """
    number, found, searches, last = TaskContext.get().partitionId(), [], [], {}

    def close() -> None:
        ways = [[state, to, *way] for state, search in enumerate(searches) for to, way in search.ranked().items()]
        found[1:] = [{"slice": number, "conv": None if last["conv"] is None else str(last["conv"]), "ways": ways,
                      "letter": last["letter"], "wording": last["wording"]}]

    for batch in batches:
        for turn in turns_of(batch):
            if not searches or turn["conv"] != last["conv"]:
                if searches:
                    close()
                searches, last = [Search(state) for state in ((START,) if searches else range(4))], {}
            kind = (turn["letter"], fault_of(turn, last))
            last = turn
            for search in searches:
                search.add(kind)
    if searches:
        close()
    yield pa.RecordBatch.from_pylist(found, pa.schema([("slice", pa.int32()), ("conv", pa.string()), ("ways", pa.list_(pa.list_(pa.int64()))),
                                                       ("letter", pa.string()), ("wording", pa.binary())]))


def chained(parts: list[Row]) -> tuple[dict[int, tuple[int, dict]], dict[int, int]]:
    """How conversations go on between partitions.

    parts: edge parts in order.  Returns, by partition, the state and the turn before its first
    conversation where that began earlier, and the state after its last one where that goes on.
    """
    begins: dict[int, tuple[int, dict]] = {}
    ends: dict[int, int] = {}
    runs: list[list[Row]] = []
    for part in parts:
        if runs and runs[-1][-1]["conv"] == part["conv"]:
            runs[-1].append(part)
        else:
            runs.append([part])
    for run in runs:
        held: dict = {START: (0, 0, None)}
        for part in run:
            offers = sorted((held[state][1], rank, held[state][0] + cost, to, state)
                            for state, to, cost, rank in part["ways"] if state in held)
            best: dict = {}
            for place, (_, _, cost, to, state) in enumerate(offers):
                if to not in best or cost < best[to][0]:
                    best[to] = (cost, place, (held[state][2], to))
            held = best
        state = best_ending({to: way[:2] for to, way in held.items()})
        path, states = held[state][2], []
        while path:
            path, state = path
            states.append(state)
        for before, part, state in zip(run, run[1:], states[:0:-1]):
            ends[before["slice"]] = state
            begins[part["slice"]] = (state, before.asDict())
    return begins, ends


EDIT = ("place bigint, slice int, edit string, fault string, out_of_order boolean, new_turn boolean, cost int")


def edited(begins: dict[int, tuple[int, dict]], ends: dict[int, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Edit the conversations of a partition: one row per edit, in order."""
    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        state, last = begins.get(number, (START, {}))
        search, decided, waiting, facts = None, deque(), deque(), deque()
        place = number << 33

        def close(to: int | None) -> None:
            found, inserted = search.end(to)
            decided.extend(found)
            decided[-1] += inserted

        def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
            nonlocal state, place
            at, out = [], []
            for k in range(len(batch)):
                letter, fault, out_of_order, new_turn, begin = facts.popleft()
                state = state if begin is None else begin
                for x in decided.popleft():
                    own = x != INSERT
                    role = ROLES[DUE[state]] if x in (INSERT, GIVE_ROLE) else None
                    state = after(state, x, letter)
                    at.append(k if own else None)
                    out.append((k, place, number, x, fault if own else None, own and out_of_order, own and new_turn,
                                edit_cost(x, fault if own else None), role))
                    place += 1
            source, *columns, role = zip(*out)
            own = pa.array(at, pa.int64())
            kinds = [pa.int64(), pa.int32(), pa.string(), pa.string(), pa.bool_(), pa.bool_(), pa.int32()]
            return pa.RecordBatch.from_arrays(
                [batch.column("conv").take(pa.array(source)), batch.column("turn").take(own),
                 pc.coalesce(pa.array(role, pa.string()), batch.column("role").take(own)), pc.fill_null(batch.column("text").take(own), ""),
                 *[pa.array(values, kind) for values, kind in zip(columns, kinds)]],
                names=["conv", "turn", "role", "text", "place", "slice", "edit", "fault", "out_of_order", "new_turn", "cost"])

        for batch in batches:
            for turn in turns_of(batch):
                begin = None
                if search is None or turn["conv"] != last["conv"]:
                    if search is not None:
                        close(None)
                        last = {}
                    begin = START if search is not None else state
                    search = Search(begin)
                fault = fault_of(turn, last)
                out_of_order = bool(last) and (last["letter"] or "") + (turn["letter"] or "") not in ("su", "ua", "au")
                new_turn = turn["turn"] is not None and turn["turn"] != last.get("turn")
                facts.append((turn["letter"], fault, out_of_order, new_turn, begin))
                last = turn
                decided.extend(search.add((turn["letter"], fault)))
            if len(batch):
                waiting.append(batch)
            while waiting and len(decided) > len(waiting[0]):
                yield rows(waiting.popleft())
        if search is not None:
            close(ends.get(number))
        while waiting:
            yield rows(waiting.popleft())
    return edit


def sorted_turns(conversations: DataFrame, id: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns by conversation and number over all partitions, with faults; the same number is never in two partitions.

    ``wording`` is set where a conversation has the same role and text more than once.
    """
    blank = " \t\n\x0b\f\r"
    rows = conversations.select(F.col(id).alias("conv"), F.col(turn).alias("turn"), F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
                                whole_text(text).alias("text"))
    rows = (rows.withColumn("ending", F.right(F.rtrim("text", F.lit(blank)), F.lit(1)))
            .withColumn("words", F.when(F.col("ending") != "", F.unhex(F.md5(F.concat(F.length("role").cast("string"), "role", "text"))))))
    number = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    repeated = stored(rows.filter("words is not null").groupBy("conv", "words").agg(F.min(number).alias("first"), F.count("*").alias("times"))
                      .filter("times > 1").select(F.col("conv").alias("of"), F.col("words").alias("wording"), "first"), "repeated-turns")
    letter = F.left("role", F.lit(1))
    return (rows.join(repeated, F.col("conv").eqNullSafe(F.col("of")) & (F.col("words") == F.col("wording")), "left")
            .select("conv", "turn", "role", "text", "wording", F.when(letter.isin("s", "u", "a"), letter).alias("letter"),
                    F.when(F.col("ending") == "", "blank").when(F.col("first") < number, "duplicate")
                    .when(~F.col("ending").isin(".", "!", "?"), "truncated").alias("fault"))
            .repartitionByRange("conv", "turn").sortWithinPartitions("conv", "turn", "role", "text"))


def repair_edits(conversations: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The edits of the cheapest repair of each conversation, one row per edit; ``place`` gives their order.

    ``edit`` is K (kept), R (other role), D (deleted) or I (inserted); without the deleted rows, ``conv``,
    ``turn``, ``role`` and ``text`` are the repaired conversations.  ``fault``: blank (no text), duplicate
    (role and text seen earlier in the conversation) or truncated (no full stop, question or exclamation
    mark at the end).  ``out_of_order``: whether the role doesn't follow that of the turn before it.

    Turns are taken by number, those without one first, and turns with the same number by role and text.
    Null texts are blank, null roles are no valid ones, and turns with a null id form one conversation.
    Repeated rows are duplicates.  Other columns play no part.
    """
    turns = sorted_turns(conversations, id, turn, role, text).checkpoint()
    parts = turns.mapInArrow(edge_parts, PART).collect()
    begins, ends = chained(sorted(parts, key=lambda part: part["slice"]))
    kinds = ", ".join(f"{name} {turns.schema[name].dataType.simpleString()}" for name in ("conv", "turn", "role", "text"))
    return turns.mapInArrow(edited(begins, ends), f"{kinds}, {EDIT}")


def joined(value: Column, separator: str) -> Column:
    """Texts that aren't null, in the order of ``place``, with a separator in between; null if there are none."""
    pairs = F.sort_array(F.collect_list(F.when(value.isNotNull(), F.struct("place", value.alias("text")))))
    return F.when(F.size(pairs) > 0, F.array_join(F.transform(pairs, lambda x: x["text"]), separator))


def repair_report(conversations: DataFrame, ids: DataFrame | None = None, id: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cost and letters of its repair, and a digest of the result.

    ``gaps``: numbers missing between the smallest and the largest turn.  ``illegal``: turns whose role
    doesn't follow the one before.  ``repaired_sha256`` is over the lines ``role:text`` of the repaired
    conversation.  ids: a table of conversations that are listed even if they have no turns, with zeros,
    no edits and the digest of an empty text.  See ``repair_edits`` for unusual rows.
    """
    edits = repair_edits(conversations, id, turn, role, text)
    line = F.when(F.col("edit") != DELETE, F.concat("role", F.lit(":"), "text"))
    counts = {name: F.count_if(F.col("fault") == name) for name in ("blank", "duplicate", "truncated")}
    counts |= {"turns": F.count_if("new_turn"), "illegal": F.count_if("out_of_order"), "cost": F.sum("cost")}
    parts = edits.groupBy("conv", "slice").agg(
        F.min("turn").alias("least"), F.max("turn").alias("most"), *[value.alias(name) for name, value in counts.items()],
        joined(F.col("edit"), "").alias("audit"), joined(line, "\n").alias("lines"))
    whole = parts.withColumnRenamed("slice", "place").groupBy("conv").agg(
        (F.max("most") - F.min("least") + 1 - F.sum("turns")).alias("gaps"), *[F.sum(name).alias(name) for name in counts],
        joined(F.col("audit"), "").alias("audit"), joined(F.col("lines"), "\n").alias("lines"))
    if ids is not None:
        whole = (ids.select(F.col(id).alias("wanted")).distinct().join(whole, F.col("wanted").eqNullSafe(F.col("conv")), "left")
                 .withColumn("conv", F.col("wanted")))
    return whole.select(
        F.col("conv").alias(id), *[F.coalesce(F.col(name).cast("bigint"), F.lit(0)).alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        F.coalesce("audit", F.lit("")).alias("audit"), F.sha2(F.coalesce("lines", F.lit("")), 256).alias("repaired_sha256"))
