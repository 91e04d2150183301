from pyspark.sql import functions as F

from kopeck.llm.language import identify, suffix_automaton


def test_automaton_accepts_exactly_the_substrings():
    text = [ord(c) for c in "abracadabra"]
    steps = suffix_automaton(text)

    def accepts(word):
        at = 0
        for symbol in word:
            if symbol not in steps[at]:
                return False
            at = steps[at][symbol]
        return True

    pieces = {tuple(text[i:j]) for i in range(11) for j in range(i, 12)}
    assert all(accepts(p) for p in pieces)
    assert not any(accepts(p + (ord("z"),)) for p in pieces)
    assert not accepts([ord(c) for c in "abrab"])


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify(docs, learn=~held_out).join(docs.filter(held_out), "doc_id").filter("lang_pred != 'und'")
    right = found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97


def test_odd_rows(odd_docs, no_docs):
    got = {r["doc_id"]: r for r in identify(odd_docs, learn=F.lit(True)).collect()}
    assert {i for i, r in got.items() if r["lang_pred"] == "und"} == {None, 3, 4, 5, 9}
    assert all(0 <= r["score"] <= 1 for r in got.values())
    unlearned = identify(odd_docs, learn=F.lit(False)).select("lang_pred").distinct().collect()
    assert [r["lang_pred"] for r in unlearned] == ["und"]
    assert identify(no_docs, learn=F.lit(True)).count() == 0


def test_languages_of_other_scripts(spark):
    """Short samples written for this test, and other sentences of the same languages."""
    samples = {
        "zh": ["今天天气很好,我们去公园散步。", "他在北京的一所大学学习经济。", "这本书是我的老师送给我的。"],
        "ja": ["今日は天気がいいので、公園を散歩します。", "彼は東京の大学で経済を勉強しています。", "この本は先生からもらいました。"],
        "ru": ["Сегодня хорошая погода, и мы идём гулять в парк.", "Он изучает экономику в университете.", "Эту книгу мне подарил учитель."],
        "el": ["Σήμερα ο καιρός είναι καλός και πάμε βόλτα στο πάρκο.", "Σπουδάζει οικονομικά στο πανεπιστήμιο.", "Αυτό το βιβλίο μου το έδωσε ο δάσκαλος."],
        "en": ["The weather is fine today and we walk in the park.", "He studies economics at the university.", "My teacher gave me this book."],
    }
    new = {
        "zh": "我们的老师今天在大学。", "ja": "先生は今日、大学にいます。", "ru": "Наш учитель сегодня в университете.",
        "el": "Ο δάσκαλος είναι σήμερα στο πανεπιστήμιο.", "en": "Our teacher is at the university today.",
    }
    rows = [(i, text, lang) for lang, texts in samples.items() for i, text in enumerate(texts)]
    rows += [(10, text, None) for text in new.values()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify(docs.withColumn("doc_id", F.col("text")), learn=F.col("lang").isNotNull()).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found if r["doc_id"] in new.values()} == {t: lang for lang, t in new.items()}
