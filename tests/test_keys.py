"""Keys of classes against a test of every set of properties."""

import random
from itertools import combinations

from lodlens import vocab as V
from lodlens.operators.keys import discover_keys

SCHEMA = "dump_id long, s string, s_kind string, p string, o string, o_kind string, o_datatype string, o_lang string"


def _brute(rows):
    found = set()
    for dump, cls in {(r[0], r[4]) for r in rows if r[3] == V.RDF_TYPE}:
        own = {r[1] for r in rows if r[0] == dump and r[3] == V.RDF_TYPE and r[4] == cls}
        values = {s: {} for s in own}
        for r in rows:
            if r[0] == dump and r[1] in own and r[3] != V.RDF_TYPE:
                values[r[1]].setdefault(r[3], set()).add((r[4], r[5], r[6], (r[7] or "").lower()))
        keys, properties = [], sorted({p for v in values.values() for p in v})
        for size in range(1, len(properties) + 1):
            for chosen in combinations(properties, size):
                full = [v for v in values.values() if all(p in v for p in chosen)]
                clash = any(all(a[p] & b[p] for p in chosen) for a, b in combinations(full, 2))
                if len(full) > 1 and not clash and not any(set(k) <= set(chosen) for k in keys):
                    keys.append(chosen)
                    found.add((dump, cls, chosen, len(full)))
    return found


def test_keys_equal_every_set_tried(spark):
    r, rows = random.Random(8), []
    for dump in (1, 2):
        for i in range(14):
            s = f"s{i}"
            rows += [(dump, s, "iri", V.RDF_TYPE, c, "iri", None, None) for c in r.sample("ABC", r.choice([1, 1, 2]))]
            for p, size in (("p", 3), ("q", 4), ("r", 5), ("t", 30), ("u", 2)):
                for _ in range(r.choice([0, 1, 1, 1, 2])):
                    rows.append((dump, s, "iri", p, str(r.randrange(size)), "literal", None, r.choice([None, "en", "EN"] if p == "q" else [None])))
    want = _brute(rows)
    assert {len(k[2]) for k in want} >= {1, 2, 3}
    got = discover_keys(spark.createDataFrame(rows + rows[:20], SCHEMA)).collect()
    assert {(k.dump_id, k["class"], tuple(k.properties), k.instances) for k in got} == want and len(got) == len(want)


def test_no_classes(spark):
    assert discover_keys(spark.createDataFrame([(1, "s", "iri", "p", "o", "iri", None, None)], SCHEMA)).count() == 0


def test_instances_that_agree_on_many_properties(spark):
    # Two instances share 24 properties, so 16 million sets are no keys.
    rows = [(1, s, "iri", V.RDF_TYPE, "A", "iri", None, None) for s in "xyz"]
    rows += [(1, s, "iri", f"p{i:02}", f"{v}", "literal", None, None) for s in "xy" for i in range(24) for v in range(3)]
    rows += [(1, s, "iri", "code", s, "literal", None, None) for s in "xyz"] + [(1, "z", "iri", "p00", "9", "literal", None, None)]
    got = discover_keys(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(1, "A", ["code"], 3)]
