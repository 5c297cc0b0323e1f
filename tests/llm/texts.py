"""Small text tables for the tests; all of their content is invented."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, key string, hub long, row_id int, host int, n_chars int"


def words(text):
    return WORD.findall(text or "")


def sample_rows(seed=5):
    """Texts with exact and near copies, shared passages, odd white space, blanks, nulls and a repeated row."""
    r = random.Random(seed)
    vocabulary = ["".join(r.choice("abcdefghijklmnopqrstuvwxyzéñ") for _ in range(r.randrange(2, 11))) for _ in range(900)]
    passage = " ".join(r.choice(vocabulary) for _ in range(20))
    texts = [None, "", " \n\t ", "one", "One", "a b", "é"]
    for i in range(60):
        own = [r.choice(vocabulary) for _ in range(r.randrange(5, 260))]
        if i % 4 == 0:
            own.insert(len(own) // 2, passage)
        text = ""
        for w in own:
            text += w + r.choice([" "] * 12 + ["\n", "  ", "\t", ".\n"])
        texts.append(text)
        if i % 3 == 0:
            texts.append(text.replace("  ", " ").replace("\t", " "))
        if i % 5 == 0:
            for _ in range(3):
                edited = text.split(" ")
                edited[r.randrange(len(edited))] = "changed"
                texts.append(" ".join(edited))
    texts.append("long " * 3 + "x" * 50_000 + " " + " ".join(r.choice(vocabulary) for _ in range(9000)))
    order = list(range(len(texts)))
    r.shuffle(order)
    rows = [(3 * i, texts[k], ["en", None][i % 2], ["a", "b", None][i % 3], "k", 1, 2, 3, 4) for i, k in enumerate(order)]
    return rows + [rows[9]]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
