"""Format chat turns for training, with a loss mask and attachment records.

A turn's content is a list of typed parts.  A visitor walks the parts in order:
text is escaped and copied, an image, audio or document part becomes a numbered
placeholder, and its reference and the number of tokens it will expand to are
recorded.  Turns are wrapped in start and end marks::

    <|turn|>user
    text of the turn<|end|>

Control strings inside texts get a backslash after their first character (one
more if they have some already), so no text can forge a mark and every text can
be read back exactly.

Defined cases: a null text or part list is an empty turn; a null role is an
empty role; turns with the same number are ordered by role and content; a null
conversation id is a conversation of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|turn|>", "<|end|>\n"
# What a tokenizer may read as control strings: marks of this and of other common chat templates.
CONTROL = r"(\||/?s>|/?INST\]|/?SYS>>)"
# Tokens that one unit of an attachment expands to: an image tile, a second of audio, a document page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 1000}


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def text_part(text: Column) -> Column:
    """A part list that holds one text."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), none.cast("string").alias("ref"), none.cast("double").alias("units")))


def flatten_parts(parts: Column) -> Column:
    """The turn's text with placeholders in place of attachments, in order.

    Neighbouring texts are joined before they are escaped, so that no control string can hide in two halves.
    """
    def visit(part: Column, i: Column) -> Column:
        is_text = F.coalesce(part["kind"], F.lit("text")) == "text"
        mark = F.concat(F.lit("<|"), F.url_encode(part["kind"]), F.lit(":"), i.cast("string"), F.lit("|>"))
        return F.struct(F.when(~is_text, mark).alias("mark"), F.when(is_text, F.coalesce(part["text"], F.lit(""))).alias("text"))

    whole = F.aggregate(F.transform(parts, visit), F.struct(F.lit("").alias("done"), F.lit("").alias("text")), lambda so_far, part: F.when(
        part["mark"].isNull(), F.struct(so_far["done"].alias("done"), F.concat(so_far["text"], part["text"]).alias("text"))).otherwise(
        F.struct(F.concat(so_far["done"], escape(so_far["text"]), part["mark"]).alias("done"), F.lit("").alias("text"))),
        lambda so_far: F.concat(so_far["done"], escape(so_far["text"])))
    return F.coalesce(whole, F.lit(""))


def attachments(parts: Column) -> Column:
    """Kind, part number, reference and expanded token count of every part that is not text."""
    numbered = F.transform(parts, lambda p, i: F.struct(p["kind"].alias("kind"), i.alias("part"), p["ref"].alias("ref"), p["units"].alias("units")))

    def record(p: Column) -> Column:
        rate = F.lit(TOKENS_PER_UNIT["document"])
        for kind, tokens in TOKENS_PER_UNIT.items():
            rate = F.when(p["kind"] == kind, tokens).otherwise(rate)
        return F.struct(p["kind"].alias("kind"), p["part"].alias("part"), p["ref"].alias("ref"),
                        F.ceil(F.coalesce(p["units"], F.lit(1.0)) * rate).cast("long").alias("tokens"))

    return F.transform(F.filter(numbered, lambda p: F.coalesce(p["kind"], F.lit("text")) != "text"), record)


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns (conv_id, turn, role, parts)``.

    ``formatted`` is the training text.  ``loss`` lists the spans of it that are
    trained on, as code points, with the number and start of their turn;
    ``attachments`` lists what the placeholders stand for.
    """
    role = F.coalesce("role", F.lit(""))
    rows = (turns.select("conv_id", "turn", role.alias("role"), flatten_parts(F.col("parts")).alias("body"), attachments(F.col("parts")).alias("found"))
            .withColumn("head", F.concat(F.lit(START), F.url_encode("role"), F.lit("\n")))
            .withColumn("chars", F.length("head") + F.length("body") + len(END)))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    rows = (rows.withColumn("no", F.row_number().over(order) - 1)
            .withColumn("at", F.sum("chars").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("chars")))
    start = F.col("at") + F.length("head")
    span = F.struct("no", F.col("at").alias("turn_start"), start.alias("start"), (start + F.length("body")).alias("end"))
    pieces = F.sort_array(F.collect_list(F.struct("no", F.concat("head", "body", F.lit(END)).alias("text"))))
    return rows.groupBy("conv_id").agg(
        F.array_join(F.transform(pieces, lambda p: p["text"]), "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("role") == trained_role, span))).alias("loss"),
        F.flatten(F.transform(F.sort_array(F.collect_list(F.when(F.size("found") > 0, F.struct("no", "found")))),
                              lambda t: F.transform(t["found"], lambda a: F.struct(t["no"].alias("turn_no"), a.alias("attachment"))))).alias("attachments"))


def _turn_texts(formatted: Column) -> Column:
    """The turns of a formatted conversation, each from its role to its end mark."""
    return F.filter(F.split(formatted, r"<\|turn\|>", -1), lambda t, i: i > 0)


def parse_turns(formatted: Column) -> Column:
    """Role and text of every turn, read back from a formatted conversation."""
    def parse(turn: Column) -> Column:
        head = F.position(F.lit("\n"), turn)
        return F.struct(F.url_decode(F.substring_index(turn, "\n", 1)).alias("role"),
                        unescape(F.substring(turn, head + 1, F.length(turn) - head - len(END))).alias("text"))

    return F.transform(_turn_texts(formatted), parse)


def trained_texts(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, as they were before escaping."""
    texts = _turn_texts(formatted)
    return F.transform(loss, lambda s: unescape(F.substring(
        F.get(texts, s["no"]), (s["start"] - s["turn_start"] - len(START) + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Sizes and digests of each formatted conversation, computed from what can be read back from it."""
    chats = format_chats(conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    said = parse_turns(F.col("formatted"))
    chats = chats.withColumn("said", said).withColumn("trained", F.array_join(trained_texts(F.col("formatted"), F.col("loss")), ""))
    told = F.array_join(F.transform("said", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select("conv_id", F.size("said").cast("long").alias("n_turns"), F.sha2(F.encode(told, "UTF-8"), 256).alias("turns_sha256"),
                        F.length("trained").cast("long").alias("loss_chars"), F.sha2(F.encode("trained", "UTF-8"), 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
