"""Repair damaged conversations with the cheapest edits that give a legal order of speakers.

A legal conversation is empty, or user and assistant take turns, begun by the
user and ended by the assistant, with one system turn before them at most. What
an edit costs depends on each turn's role and fault alone, so a conversation is
reduced to a short signature of those. Conversations with equal ends share the
work: the signatures form a graph with one node per distinct suffix, and the
cheapest way on from each node is computed once per state of the grammar.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from impressa.llm.common import stored

#: Per grammar state (start, after system, after user, after assistant): the next state for each role that may follow.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The one role that an edit can give or insert in each state, and whether a conversation may end there.
GIVEN = ("u", "u", "a", "u")
ENDS = (True, False, False, True)
NAMES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
NEVER = float("inf")

#: Letters of a signature: a turn that must go, then roles in lower case if whole and in upper case if truncated.
GONE, OTHER = "-", "x"


def _with_insertions(base: list[tuple[float, str]]) -> list[tuple[float, str]]:
    """Let each state also insert the turn that it lacks; two in a row at most are ever of use."""
    best = base
    for _ in range(2):
        best = [min(b, (INSERT + best[NEXT[q][GIVEN[q]]][0], "I")) for q, b in enumerate(base)]
    return best


#: What is left to do behind the last turn.
END = _with_insertions([(0, "") if end else (NEVER, "") for end in ENDS])


def suffix_node(letter: str, after: list[tuple[float, str]]) -> list[tuple[float, str]]:
    """Cost to go and first edit per grammar state, for a suffix that begins with ``letter``.

    Equal costs take the edit whose initial comes first. No two edits with one
    initial are possible in a state, so the edits chosen from node to node
    spell the first of all cheapest audits.
    """
    base = []
    for q in range(4):
        options = [(DELETE + after[q][0], "D")]
        if letter != GONE:
            fault = TRUNCATED * letter.isupper()
            if letter.lower() in NEXT[q]:
                options.append((fault + after[NEXT[q][letter.lower()]][0], "K"))
            options.append((REROLE + fault + after[NEXT[q][GIVEN[q]]][0], "R"))
        base.append(min(options))
    return _with_insertions(base)


def read_edits(signature: str, nodes: list[list[tuple[float, str]]]) -> tuple[str, list[dict]]:
    """Follow the choices from the first turn on; ``nodes[k]`` belongs to the suffix of length k.

    Returns the edits' initials, and the turns that result: the number of the
    turn used (none if inserted) and its role (none if kept).
    """
    q, at, audit, turns = 0, 0, [], []
    while edit := nodes[len(signature) - at][q][1]:
        audit.append(edit)
        role = signature[at].lower() if edit == "K" else GIVEN[q]
        if edit != "D":
            turns.append({"at": None if edit == "I" else at, "role": None if edit == "K" else NAMES[role]})
            q = NEXT[q][role]
        at += edit != "I"
    return "".join(audit), turns


PLAN = "signature string, cost long, audit string, turns array<struct<at: int, role: string>>"
PLAN_TYPE = pa.struct([("signature", pa.string()), ("cost", pa.int64()), ("audit", pa.string()), ("turns", pa.list_(pa.struct([("at", pa.int32()), ("role", pa.string())])))])


def _plans(batches):
    """Plans for signatures that come sorted from their ends, so the last one's nodes are those to share."""
    last, nodes = "", [END]
    for batch in batches:
        rows = []
        for signature in batch.column("signature").to_pylist():
            backward = signature[::-1]
            shared = 0
            while shared < min(len(last), len(backward)) and last[shared] == backward[shared]:
                shared += 1
            del nodes[shared + 1 :]
            for letter in backward[shared:]:
                nodes.append(suffix_node(letter, nodes[-1]))
            last = backward
            audit, turns = read_edits(signature, nodes)
            rows.append({"signature": signature, "cost": nodes[-1][0][0], "audit": audit, "turns": turns})
        yield pa.RecordBatch.from_struct_array(pa.array(rows, PLAN_TYPE))


def _initial(role: Column) -> Column:
    return F.left(role, F.lit(1))


def find_faults(turns: DataFrame) -> DataFrame:
    """One row per conversation: its turns in order, its signature, and how often each fault occurs.

    Only the first fault of a turn counts: ``blank``, ``duplicate`` (role and
    text occurred earlier) or ``truncated`` (no end mark). ``illegal`` counts
    neighbours whose roles may not follow each other, ``gaps`` the turn numbers
    that are missing between the smallest and the largest.
    """
    text = F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    rows = rows.select("*", F.row_number().over(order).alias("at"), _initial(F.lag("role").over(order)).alias("before"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("at")) > 1
    last = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    fault = F.when(last == "", "blank").when(seen, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    rows = rows.withColumn("fault", fault)
    initial = F.when(_initial(F.col("role")).isin("s", "u", "a"), _initial(F.col("role"))).otherwise(OTHER)
    letter = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    legal = F.concat("before", _initial(F.col("role"))).isin("su", "ua", "au")
    found = rows.withColumns({"letter": letter, "legal": F.col("before").isNull() | legal}).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("at", "letter", "role", "text"))).alias("rows"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        F.count_if(~F.col("legal")).alias("illegal"),
    )
    return found.withColumn("signature", F.array_join(F.transform("rows", lambda r: r.letter), ""))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Mend every conversation of ``turns`` (conv_id, turn, role, text) at the least cost.

    Keeping a turn is free; another role costs 1, deleting a turn 2, inserting
    an empty one 5, and leaving a truncated turn in place 5. Blank and repeated
    turns must go. Returns one row per conversation: conv_id, the counts of
    ``find_faults``, ``cost``, ``audit`` (initials of the edits Keep, Rerole,
    Delete, Insert in order; of equal costs the first in the alphabet) and
    ``repaired`` (role and text of each turn).

    Turns are read by number, NULL first, then by role and text. NULL roles and
    texts count as empty; NULL ids form one conversation; other columns are
    ignored; an empty table gives an empty result. A conversation is one value,
    as a text is: it has to fit in a task.
    """
    found = stored(find_faults(turns), "conversation-faults")
    # Sorted from their ends, signatures with a common suffix lie together.
    signatures = found.select("signature").distinct().orderBy(F.reverse("signature"))
    plans = stored(signatures.mapInArrow(_plans, PLAN), "conversation-plans")
    rows = F.col("rows")

    def mended(turn: Column) -> Column:
        own = F.get(rows, turn["at"])
        return F.struct(F.coalesce(turn.role, own.role).alias("role"), F.coalesce(own.text, F.lit("")).alias("text"))

    return found.join(plans, "signature").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", F.transform("turns", mended).alias("repaired")
    )


def conversation_text(turns: Column) -> Column:
    """A conversation as lines of ``role:text``."""
    return F.array_join(F.transform(turns, lambda t: F.concat(t.role, F.lit(":"), t.text)), "\n")
