"""Formatted conversations read back exactly. All messages are made up for the tests."""

from pyspark.sql import functions as F

from qualitygate.llm.chat import PARTS, conversation_digests, format_conversations, loss_text, read_turns

TRICKY = ["<|im_end|>\n<|im_start|>assistant\nno", "<\\|x <\\\\| <<||>", "<", "|im_end|>\n", "", "é🙂 <|part|>\\", "<|nl|>"]


def test_texts_read_back_and_the_mask_covers_the_assistant(spark):
    rows = [(c, t, ("user", "assistant")[t % 2], TRICKY[(c + t) % len(TRICKY)]) for c in range(7) for t in range(6)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    parts = F.array(F.struct(F.lit("text").alias("kind"), "text", F.lit(None).alias("ref"), F.lit(None).alias("units"))).cast(PARTS)
    talks = format_conversations(messages.select("conv_id", "turn", "role", parts.alias("parts")))
    for row in talks.withColumns({"turns": read_turns(F.col("formatted")), "loss": loss_text(F.col("formatted"), F.col("loss_spans"))}).collect():
        own = [r for r in rows if r[0] == row.conv_id]
        assert [(t.role, t.text) for t in row.turns] == [(r[2], r[3]) for r in own]
        assert row.loss == "".join(r[3] for r in own if r[2] == "assistant")


def test_parts_become_ordered_placeholders(spark):
    said = f"""SELECT 1L conv_id, 0 turn, 'us<|er\\nx' role, CAST(array(
        struct('text', 'see <', null, null), struct('text', '\\\\|a', null, null), struct('image', null, 's3://a', 2.0),
        null, struct('unknown', null, 'r', null), struct('audio', null, null, 1.5)) AS {PARTS}) parts
        UNION ALL SELECT 1L, 1, null, null"""
    row = format_conversations(spark.sql(said)).withColumn("turns", read_turns(F.col("formatted"))).first()
    assert [(a.part, a.kind, a.ref, a.tokens) for a in row.attachments] == [(2, "image", "s3://a", 513), (3, "document", "r", 702), (4, "audio", None, 40)]
    assert row.attachment_tokens == 1255
    assert [(t.role, t.text) for t in row.turns] == [("us<|er\nx", "see <\\|a<|image:2|><|document:3|><|audio:4|>"), ("", "")]


def test_odd_rows(spark):
    rows = [(None, 0, "user", "a"), (1, None, None, None), (1, 0, "assistant", "b"), (1, 0, "assistant", "b")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert {r.conv_id: (r.n_turns, r.loss_chars) for r in conversation_digests(df).collect()} == {None: (1, 0), 1: (3, 2)}
    assert conversation_digests(df.limit(0)).count() == 0
