"""Rebuild conversations from event logs and render them for training.

A log has one row per event: text streamed in (``delta``), a message replaced
(``edit``) or an answer started anew (``regenerate``). Logs are partitioned by
conversation, sorted by sequence number and folded into final messages, which
are rendered as ``<s>role``, a line feed, the text and ``</s>``.

Control strings inside roles and texts are escaped by a backslash after their
first character; one that already has backslashes there gets one more, so
``unescape`` always gives back the original.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

TRAINED_ROLE = "assistant"

_CONTROL = r"(/?s>|/?INST\]|</?SYS>>)"
_PLAIN = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(r"<s>(.*?)\n(.*?)</s>\n", re.DOTALL)


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def fold(events: Iterable[dict]) -> list[tuple[str, str]]:
    """Final role and text of each message, from one conversation's events in order.

    Messages are ordered by number. The last role given for a message holds;
    events of other kinds change nothing, and null texts are empty.
    """
    messages: dict[int, tuple[str, list[str]]] = {}
    last = None
    for event in events:
        if event == last:
            continue
        last = event
        role, parts = messages.get(event["message"], ("", []))
        role = event["role"] or role
        if event["kind"] == "delta":
            parts.append(event["text"] or "")
        elif event["kind"] == "edit":
            parts = [event["text"] or ""]
        elif event["kind"] == "regenerate":
            parts = []
        else:
            continue
        messages[event["message"]] = (role, parts)
    numbers = sorted(messages, key=lambda number: (number is None, number))
    return [(messages[n][0], "".join(messages[n][1])) for n in numbers]


def render(messages: Iterable[tuple[str, str]]) -> tuple[str, list[dict]]:
    """The formatted conversation and the spans (in code points) that are trained on."""
    parts, trained, at = [], [], 0
    for role, text in messages:
        head = f"<s>{escape(role.encode('unicode_escape').decode())}\n"
        text = escape(text)
        if role == TRAINED_ROLE:
            trained.append({"start": at + len(head), "end": at + len(head) + len(text)})
        parts.append(f"{head}{text}</s>\n")
        at += len(parts[-1])
    return "".join(parts), trained


def read_back(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    return [(unescape(role).encode().decode("unicode_escape"), unescape(text)) for role, text in _TURN.findall(formatted)]


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("trained", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
    ready, size = [], 0
    for conv_id, events in groupby(rows, key=lambda row: row["conv_id"]):
        formatted, trained = render(fold(events))
        ready.append({"conv_id": conv_id, "formatted": formatted, "trained": trained})
        size += len(formatted)
        if size > 4_000_000:
            yield pa.RecordBatch.from_pylist(ready, schema)
            ready, size = [], 0
    yield pa.RecordBatch.from_pylist(ready, schema)


def format_conversations(events: DataFrame) -> DataFrame:
    """Format every conversation of a log.

    ``events`` has ``conv_id``, ``seq``, ``message`` (its number in the
    conversation), ``kind``, ``role`` and ``text``. Returns ``conv_id``,
    ``formatted`` and ``trained``, the spans of assistant texts. An event that
    was delivered twice counts once. Events without a conversation id are
    taken as one conversation.
    """
    columns = ["conv_id", "seq", "message", "kind", "role", "text"]
    return (
        events.select(*columns).repartition("conv_id").sortWithinPartitions(*columns)
        .mapInArrow(_format, "conv_id long, formatted string, trained array<struct<start:long,end:long>>")
    )
