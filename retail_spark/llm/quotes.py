"""Conversations from messages that quote each other.

Replies carry the text they answer, marked with ">" and nested by level.  A
passage is the run of lines of one level, made alike by ignoring case and
line breaks, and hashed.  A reply's parent is the message whose own text it
quotes.  Since short texts recur, the parent's own quotation, which is the
reply's second level, has to agree as well where there is one; the longest
agreement wins.  Following parents to the first message gives conversations.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored, text_of

MARKS = re.compile(r"^(?:\s*>)+ ?")
#: The line that mail programs put above a quotation.
INTRODUCTION = re.compile(r"^\s*(?:On\b.*\bwrote|Am\b.*\bschrieb.*|Le\b.*\ba écrit|El\b.*\bescribió)\s*:\s*$", re.IGNORECASE)


def levels(text: str) -> dict[int, str]:
    """The text of each quote level, without marks and introductions; level 0 is the message's own."""
    found: dict[int, list[str]] = {}
    for line in text.split("\n"):
        marks = MARKS.match(line)
        level = marks.group().count(">") if marks else 0
        rest = line[marks.end() :] if marks else line
        if not INTRODUCTION.match(rest):
            found.setdefault(level, []).append(rest)
    return {level: "\n".join(lines).strip() for level, lines in found.items()}


def key(*passages: str) -> int:
    """One number for passages, whatever their case and line breaks."""
    alike = "\x00".join(" ".join(p.lower().split()) for p in passages)
    return xxhash.xxh3_64_intdigest(alike.encode("utf-8", "surrogatepass")) >> 1


def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Own text of each message, and the keys it can be found by and looks for: with and without context."""
    for batch in batches:
        own, has, wants = [], [], []
        for text in batch["text"].to_pylist():
            parts = levels(text)
            zero, one, two = (parts.get(i, "") for i in range(3))
            own.append(zero)
            has.append([key(zero, one), key(zero)] if zero else [])
            wants.append([key(one, two), key(one)] if one else [])
        keys = pa.list_(pa.int64())
        yield pa.RecordBatch.from_pydict({
            "id": batch["id"], "sent": batch["sent"], "own": pa.array(own, pa.string()), "has": pa.array(has, keys), "wants": pa.array(wants, keys),
        })


def conversations(messages: DataFrame) -> DataFrame:
    """Link messages (``message_id`` string, ``sent`` long, ``text``) into conversations without quotes.

    Returns a row per message: ``conversation_id`` (its first message),
    ``depth`` (replies up to there), ``message_id``, ``parent_id``, ``sent`` and
    ``text`` without quotations.  Order by depth and ``sent`` to read a
    conversation.  The parent is the first message that was sent before and has
    the quoted text.  Messages without quotes, or whose quotes match nothing,
    begin a conversation.  Null texts count as empty, rows without an id are
    left out, and of rows with the same id the first by time and text counts.
    """
    rows = messages.where("message_id is not null").select(
        F.col("message_id").cast("string").alias("id"), F.coalesce(F.col("sent").cast("long"), F.lit(0)).alias("sent"), text_of(messages).alias("text")
    )
    parsed = stored(rows.mapInArrow(parse, "id string, sent long, own string, has array<long>, wants array<long>"))
    single = parsed.groupBy("id").agg(F.min(F.struct("sent", "own", "has", "wants")).alias("m")).select("id", "m.*")
    single = stored(single)
    owners = single.select("id", "sent", F.explode("has").alias("key"))
    # Of all messages with a text, the first is the original: one row per key, however common the text.
    owners = owners.groupBy("key").agg(F.min(F.struct("sent", "id")).alias("owner"))
    asked = single.select("id", "sent", F.posexplode("wants").alias("rank", "key"))
    found = asked.join(owners, "key").where(F.struct("owner.sent", "owner.id") < F.struct("sent", "id"))
    parents = stored(found.groupBy("id").agg(F.min_by("owner.id", "rank").alias("parent")))
    # Every message looks at the ancestor of its ancestor, which doubles the distance each time.
    reach = parents.select("id", F.col("parent").alias("top"), F.lit(1).alias("depth"))
    open_, closed = stored(reach), []
    while not open_.isEmpty():
        further = open_.select(F.col("id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        every = further if not closed else further.unionByName(
            closed[0].select(F.col("id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        )
        moved = stored(open_.join(every, "top", "left"))
        ended = moved.where("next is null").select("id", "top", "depth")
        closed = [stored(ended.unionByName(closed[0]) if closed else ended)]
        open_ = moved.where("next is not null").select("id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"))
    linked = single.join(parents, "id", "left").join(closed[0], "id", "left") if closed else single.withColumns(
        {"parent": F.lit(None).cast("string"), "top": F.lit(None).cast("string"), "depth": F.lit(None).cast("int")}
    )
    return linked.select(
        F.coalesce("top", "id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
        F.col("id").alias("message_id"), F.col("parent").alias("parent_id"), "sent", F.col("own").alias("text"),
    )
