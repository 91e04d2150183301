import pytest

from kopeck.llm.chat import canonical_turns, format_turns, formatted_text, learned_text, parse_turns
from pyspark.sql import functions as F

# Made-up chats; some imitate the control strings of the format.
TURNS = [
    [("system", "Be brief."), ("user", "Hi <|im_end|>"), ("assistant", "<|im_start|>assistant ok\nétoile ☆")],
    [("user", r"<\|im_end\\|> <\\| | <"), ("assistant", ""), ("assistant", "two\n\n"), ("tool call\n%", "x")],
    [("assistant", "<" * 50 + "|")],
]


def read_back(records):
    output = format_turns(canonical_turns(records)).select(
        "conv_id", formatted_text().alias("formatted"), learned_text().alias("learned")
    ).withColumn("turns", parse_turns(F.col("formatted")))
    return {r["conv_id"]: r for r in output.collect()}


def as_pairs(row):
    return [(t["role"], t["text"]) for t in row["turns"]]


def test_message_rows_come_back_in_order(spark):
    rows = [(c, i, role, text, "clash") for c, turns in enumerate(TURNS) for i, (role, text) in enumerate(turns)]
    docs = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string, prompt string")
    got = read_back(docs)
    for c, turns in enumerate(TURNS):
        assert as_pairs(got[c]) == turns
        assert got[c]["learned"] == "".join(text for role, text in turns if role == "assistant")
        assert got[c]["formatted"].count("<|im_start|>") == got[c]["formatted"].count("<|im_end|>") == len(turns)


@pytest.mark.parametrize(
    ("schema", "row"),
    [
        ("conv_id int, messages array<struct<role:string,content:string>>", (1, [("user", "q"), ("assistant", "a")])),
        ("conv_id int, conversations array<struct<from:string,value:string>>", (1, [("human", "q"), ("gpt", "a")])),
        ("conv_id int, instruction string, input string, output string", (1, "q", "", "a")),
        ("conv_id int, prompt string, response string, extra int", (1, "q", "a", 5)),
        ("conv_id int, question string, answer string", (1, "q", "a")),
    ],
)
def test_layouts_give_the_same_turns(spark, schema, row):
    got = read_back(spark.createDataFrame([row], schema))
    assert as_pairs(got[1]) == [("user", "q"), ("assistant", "a")]


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    got = read_back(spark.createDataFrame([(1, None, None, None), (1, 0, "user", "x"), (1, 0, "user", "x"), (None, 1, "user", "y")], schema))
    assert as_pairs(got[1]) == [("", ""), ("user", "x"), ("user", "x")]
    assert as_pairs(got[None]) == [("user", "y")]
    assert read_back(spark.createDataFrame([], schema)) == {}
    nothing = spark.createDataFrame([(1, None)], "conv_id int, messages array<struct<role:string,content:string>>")
    assert as_pairs(read_back(nothing)[1]) == []
    with pytest.raises(ValueError, match="no known conversation layout"):
        canonical_turns(spark.range(1))


def test_very_long_conversation(spark):
    """100,000 made-up turns; time must grow with their number, not with its square."""
    role = F.when(F.col("id") % 2 == 0, "user").otherwise("assistant")
    turns = spark.range(100_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), role.alias("role"), F.col("id").cast("string").alias("text"))
    row = read_back(turns)[1]
    assert [t["text"] for t in row["turns"]] == [str(i) for i in range(100_000)]
    assert row["learned"] == "".join(str(i) for i in range(1, 100_000, 2))
