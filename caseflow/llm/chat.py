"""Chat formatting: conversations become training windows of bounded length with a loss mask.

Running totals of the turns' tokens cut a conversation into turn-aligned spans. Each span becomes one window: the
system turn first, then a little history from the span before, then the span's own turns, all within a budget of
tokens. Only assistant texts of the span's own turns count for the loss, so each is learned once, although its text
may be shown again.
"""

from __future__ import annotations

import collections
import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.llm.columns import running_totals
from caseflow.llm.encoder import encoder_of
from caseflow.session import lineage_cut

#: Marks around a turn.
TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that chat models read as control tokens. Inside texts a backslash after the first character disarms them.
CONTROLS = (TURN, BODY, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>", "<|im_start|>", "<|im_end|>")
_RESTS = "|".join(regex.escape(c[1:]) for c in CONTROLS)
ESCAPED, UNESCAPED = rf"([<\[])(\\*)\\({_RESTS})", rf"([<\[])(\\*)({_RESTS})"

#: Tokens of a window, marks and repeated turns included, and most tokens of history among them.
WINDOW_TOKENS, HISTORY_TOKENS = 2048, 256
#: Windows' worth of turns that are divided into windows together. The last of them may stay short.
STRETCH = 64
#: Turn numbers that are summed together.
TURN_RANGE = 256

WINDOW = "conv_id long, window long, n_repeated int, n_tokens long, text string, loss array<struct<start:int,end:int>>"
WINDOW_ROWS = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("n_repeated", pa.int32()), ("n_tokens", pa.int64()), ("text", pa.string()),
                         ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])


def escape(text: Column) -> Column:
    """Disarm control strings: each gets one more backslash after its first character."""
    return F.regexp_replace(text, UNESCAPED, r"$1$2\\$3")


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return regex.sub(ESCAPED, r"\1\2\3", text)


def _count_tokens(turns: DataFrame, definition: str) -> DataFrame:
    """Add ``size``, the tokens of each formatted turn in column ``shown``."""
    shared = turns.sparkSession.sparkContext.broadcast({"definition": definition})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder_of(shared).encode
        for batch in batches:
            sizes = pa.array([len(encode(text)) for text in batch.column(batch.schema.get_field_index("shown")).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, sizes], names=[*batch.schema.names, "size"])

    return turns.mapInArrow(count, T.StructType([*turns.schema.fields, T.StructField("size", T.LongType())]))


def format_chats(turns: DataFrame, definition: str, window_tokens: int = WINDOW_TOKENS, history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """Training windows of conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``window`` (rising, with gaps), ``text`` (formatted), ``loss`` (places in it, in
    characters, end exclusive, of texts to learn), ``n_repeated`` (how many of its first turns repeat earlier
    ones) and ``n_tokens``. A window has at most ``window_tokens`` tokens, each turn encoded on its own with the
    tokenizer ``definition``; only a turn that is longer by itself has a longer window, alone. Null roles and texts count
    as empty, null turns come first, and ties go by role, then text; a repeated row is a turn of its own. A first turn of
    role ``system`` opens every window of its conversation that has room for it. Other columns are left out. A
    conversation of any length is spread over many tasks; its turns are stored once in the shared checkpoint folder.
    """
    if not 0 <= history_tokens <= window_tokens // 2:
        raise ValueError("history must fit in half a window")
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(BODY))
    turns = turns.withColumns({"n_head": F.char_length(head), "shown": F.concat(head, escape(F.col("text")), F.lit(END)), "one": F.lit(1),
                               "range": F.floor(F.coalesce("turn", F.lit(-(1 << 62))) / TURN_RANGE)})
    turns = running_totals(_count_tokens(turns, definition), ["conv_id"], "range", ["turn", "role", "text"],
                           {"place": ("sum", "one"), "start": ("sum", "size")})
    stretch = window_tokens * STRETCH
    turns = lineage_cut(turns.select("conv_id", "role", "n_head", "shown", "size", "place", "start", F.floor(F.col("start") / stretch).alias("stretch")))
    is_system = (F.col("place") == 0) & (F.col("role") == "system")
    # A stretch also gets what its first window repeats: the system turn and the last turns before it.
    last = turns.groupBy("conv_id").agg(F.max("stretch").alias("last")).where("last > 0")
    systems = turns.where(is_system).join(last, "conv_id").withColumn("stretch", F.explode(F.sequence(F.lit(1).cast("long"), "last"))).drop("last")
    near_end = F.col("start") + F.col("size") > (F.col("stretch") + 1) * stretch - history_tokens
    history = turns.where(near_end & ~is_system).withColumn("stretch", F.col("stretch") + 1)
    rows = turns.withColumn("again", F.lit(False)).unionByName(systems.unionByName(history).withColumn("again", F.lit(True)))
    rows = rows.repartition("conv_id", "stretch").sortWithinPartitions("conv_id", "stretch", "place")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = (row for batch in batches for row in batch.to_pylist())
        for (conv, number), own in itertools.groupby(every, lambda row: (row["conv_id"], row["stretch"])):
            windows = [_write_window(conv, number * stretch + i, window) for i, window in enumerate(_fill_windows(own, window_tokens, history_tokens))]
            yield pa.RecordBatch.from_pylist(windows, WINDOW_ROWS)

    return rows.mapInArrow(write, WINDOW)


def _fill_windows(turns: Iterable[dict], budget: int, history: int) -> Iterator[list[dict]]:
    """Divide turns in order into windows within the budget. Repeated turns are marked ``again``."""
    system, past, window, used = None, collections.deque(), [], 0
    for turn in turns:
        is_system = turn["place"] == 0 and turn["role"] == "system"
        if not turn["again"]:
            if window and used + turn["size"] > budget:
                yield window
                window = []
            if not window:
                room, repeated = budget - turn["size"], []
                if system and system["size"] <= room:
                    repeated.append(system | {"again": True})
                    room -= system["size"]
                at, left = len(past), min(room, history)
                while at and past[at - 1]["size"] <= left:
                    at -= 1
                    left -= past[at]["size"]
                window = repeated + [t | {"again": True} for t in itertools.islice(past, at, None)]
                used = sum(t["size"] for t in window)
            window.append(turn)
            used += turn["size"]
        if is_system:
            system = turn
        else:
            past.append(turn)
            while sum(t["size"] for t in past) > history + past[0]["size"]:
                past.popleft()
    if window:
        yield window


def _write_window(conv: int, number: int, turns: list[dict]) -> dict:
    """Join a window's turns and note where the texts to learn lie."""
    loss, at = [], 0
    for t in turns:
        end = at + len(t["shown"])
        if t["role"] == "assistant" and not t["again"]:
            loss.append({"start": at + t["n_head"], "end": end - len(END)})
        at = end
    return {"conv_id": conv, "window": number, "n_repeated": sum(t["again"] for t in turns), "n_tokens": sum(t["size"] for t in turns),
            "text": "".join(t["shown"] for t in turns), "loss": loss}


def read_turns(text: str, n_repeated: int = 0) -> list[tuple[str, str]]:
    """The new turns of a formatted window as (role, text)."""
    return [tuple(map(unescape, turn.removesuffix(END).split(BODY, 1))) for turn in text.split(TURN)[1 + n_repeated :]]


def read_loss(text: str, loss: list[dict]) -> str:
    """All text under a window's loss mask, as it was before formatting."""
    return "".join(unescape(text[span["start"] : span["end"]]) for span in loss)
