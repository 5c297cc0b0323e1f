"""Repair the role order of conversations with the fewest, cheapest edits.

A conversation should be an optional system turn and then user and assistant turns by
turns.  Each turn is first judged: *blank* (no visible character), *duplicate* (an earlier
turn has its role and text) or *truncated* (its last visible character ends no sentence);
the first that fits counts.  Then edits make the order right: ``K`` keeps a turn, ``R``
gives it the role user or assistant (2), ``D`` deletes it (3; blank and duplicate turns
must go), ``I`` inserts an empty user or assistant turn (2).  A truncated turn that stays
costs 1.  Of equally cheap series of edits the first in ASCII order is taken.

A conversation's signature has one letter a turn.  The distinct signatures form an
automaton whose nodes are shared endings: sorted from their ends, equal endings lie
together, and each node gets its cheapest cost-to-go and next edit for each state of the
role grammar once, for all conversations that end like this.  The edits of a whole
conversation are then read off from its first node on.

Turns are taken by ``turn`` (nulls first), then role and text.  A null role is no role; a
null text is blank.  Conversations may share a null id, which then counts as one.  Texts
pass through one at a time; only one letter a turn is ever gathered per conversation.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodlens.llm.common import stored

_VISIBLE = r"[^\x20\x09-\x0D]"
_ENDED = r"[.!?][\x20\x09-\x0D]*\z"

# States of the role grammar: what was read last.
START, SYSTEM, USER, ASSISTANT = range(4)
_KEPT = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
#: The role that a changed or inserted turn gets in each state.
_NEXT = (USER, USER, ASSISTANT, USER)
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_NEVER = 1 << 60


def _node(symbol: str | None, ending: tuple | None) -> tuple:
    """(cost to go, next edit, next state) for each grammar state, before ``symbol`` and what follows it."""
    moves = []
    for state in range(4):
        if symbol is None:
            moves.append([(0 if state in (START, ASSISTANT) else _NEVER, "", state)])
            continue
        options = [(3 + ending[state][0], "D", state)]
        if symbol != "x":
            late = symbol.isupper()
            kept = _KEPT.get((symbol.lower(), state))
            if kept is not None:
                options.append((late + ending[kept][0], "K", kept))
            options.append((2 + late + ending[_NEXT[state]][0], "R", _NEXT[state]))
        moves.append(options)
    cost = [min(options)[0] for options in moves]
    for state in (USER, ASSISTANT, USER, START, SYSTEM):
        cost[state] = min(cost[state], 2 + cost[_NEXT[state]])
    for state in range(4):
        moves[state].append((2 + cost[_NEXT[state]], "I", _NEXT[state]))
    return tuple(min(options) for options in moves)


def cheapest_edits(signatures):
    """(signature, cost, edits) for signatures sorted by their reversed text.

    The nodes on the way from the end of the last signature are kept, so a shared ending
    is worked out once.
    """
    nodes, last = [_node(None, None)], ""
    for signature in signatures:
        shared, most = 0, min(len(signature), len(last))
        while shared < most and signature[-1 - shared] == last[-1 - shared]:
            shared += 1
        del nodes[shared + 1:]
        for symbol in reversed(signature[:len(signature) - shared]):
            nodes.append(_node(symbol, nodes[-1]))
        last, state, at, edits = signature, START, len(nodes) - 1, []
        while nodes[at][state][1]:
            _, edit, state = nodes[at][state]
            edits.append(edit)
            at -= edit != "I"
        yield signature, nodes[-1][START][0], "".join(edits)


def _judged(turns: DataFrame) -> DataFrame:
    """Turns with their place, fault and signature letter."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = (F.when(F.col("text").isNull() | ~F.col("text").rlike(_VISIBLE), "blank")
             .when(F.row_number().over(same) > 1, "duplicate")
             .when(~F.col("text").rlike(_ENDED), "truncated"))
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(" "))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return (turns.withColumn("fault", fault)
            .withColumns({"place": F.row_number().over(order), "pair": F.concat(F.lag(initial).over(order), initial)})
            .withColumn("letter", F.when(F.col("fault").isin("blank", "duplicate"), "x")
                        .when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)))


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and the turns of the repaired ones.

    The first result has one row per conversation: (conv_id, gaps, blank, duplicate,
    truncated, illegal, cost, audit).  ``gaps`` counts missing turn numbers, ``illegal``
    neighbours in a wrong order; ``audit`` is the series of edits.  The second has one row
    per turn: (conv_id, place, turn, role, text, edit), ordered within each partition, which
    holds whole conversations.
    """
    columns = {"conv_id": conv_id, "turn": turn, "role": role, "text": text}
    judged = stored(_judged(turns.select(*[F.col(c).alias(name) for name, c in columns.items()])), "judged-turns")

    def count(condition):
        return F.count(F.when(condition, 1))

    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    found = judged.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"),
        *[count(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        count(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "letter"))), lambda t: t["letter"]), "").alias("signature"))

    def edit(batches):
        signatures = (s for batch in batches for s in batch["signature"].to_pylist())
        rows = []
        for row in cheapest_edits(signatures):
            rows.append(row)
            if len(rows) == 4096:
                yield _batch(rows, ["signature", "cost", "audit"])
                rows = []
        yield _batch(rows, ["signature", "cost", "audit"])

    backwards = F.reverse("signature")
    edits = stored(found.select("signature").distinct().repartitionByRange(backwards).sortWithinPartitions(backwards)
                   .mapInArrow(edit, "signature string, cost long, audit string"), "edits")
    plans = stored(found.join(edits, "signature").drop("signature"), "repairs")

    # Each conversation's edits come before its turns, so that both pass through a task once, in order.
    rows = (judged.select("conv_id", "place", "turn", "role", "text")
            .unionByName(plans.select("conv_id", F.lit(0).alias("place"), F.col("audit").alias("text")), allowMissingColumns=True))
    kind = judged.schema["conv_id"].dataType.simpleString(), judged.schema["turn"].dataType.simpleString()
    schema = f"conv_id {kind[0]}, place int, turn {kind[1]}, role string, text string, edit string"
    repaired = rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_apply, schema)
    return plans, repaired


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType] | None = None) -> pa.RecordBatch:
    types = types or [pa.string(), pa.int64(), pa.string()]
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _apply(batches):
    """Edit each conversation's turns as they pass by."""
    names = ["conv_id", "place", "turn", "role", "text", "edit"]
    edits, at, state, conversation, place, out, held = "", 0, START, None, 0, [], 0

    def put(turn, role, text, edit):
        nonlocal place, held
        place, held = place + 1, held + len(text or "")
        out.append((conversation, place, turn, role, text, edit))

    def insert():
        nonlocal at, state
        while at < len(edits) and edits[at] == "I":
            state, at = _NEXT[state], at + 1
            put(None, _ROLES[state], "", "I")

    types = None
    for batch in batches:
        types = [batch.schema.field("conv_id").type, pa.int32(), batch.schema.field("turn").type, *[pa.string()] * 3]
        for own, number, turn, role, text in zip(*(batch[c] for c in ("conv_id", "place", "turn", "role", "text"))):
            own, turn, role, text = own.as_py(), turn.as_py(), role.as_py(), text.as_py()
            if number.as_py() == 0:
                insert()
                edits, at, state, conversation, place = text, 0, START, own, 0
                continue
            insert()
            edit, at = edits[at], at + 1
            if edit == "K":
                state = _KEPT[role[0], state]
                put(turn, role, text, edit)
            elif edit == "R":
                state = _NEXT[state]
                put(turn, _ROLES[state], text, edit)
            if held > 1 << 22 or len(out) >= 8192:
                yield _batch(out, names, types)
                out, held = [], 0
    insert()
    if out:
        yield _batch(out, names, types)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation's ``role:text`` lines, joined by line feeds."""
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches):
        conversation, sums, rows, types = None, None, [], None
        for batch in batches:
            types = [batch.schema.field("conv_id").type, pa.string()]
            for own, place, role, text in zip(*(batch[c] for c in ("conv_id", "place", "role", "text"))):
                if place.as_py() == 1:
                    if sums:
                        rows.append((conversation, sums.hexdigest()))
                    conversation, sums = own.as_py(), hashlib.sha256()
                else:
                    sums.update(b"\n")
                sums.update(f"{role.as_py()}:{text.as_py()}".encode())
            yield _batch(rows, ["conv_id", "repaired_sha256"], types)
            rows = []
        if sums:
            yield _batch([(conversation, sums.hexdigest())], ["conv_id", "repaired_sha256"], types)

    return repaired.mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and digest of every conversation listed, also of those that have no turns left."""
    plans, repaired = repair_conversations(turns)
    parts = (conversations.select("conv_id").distinct().unionByName(plans, allowMissingColumns=True)
             .unionByName(conversation_digests(repaired), allowMissingColumns=True))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return parts.groupBy("conv_id").agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in counts], F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
