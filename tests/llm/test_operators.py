"""Each corpus operator against a plain computation over small made-up rows."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sevkit.llm import decontaminate, exact_copies, fuzzy_lines, language, license_texts, licenses, mixing, ngram_join, repeats, secrets, sharding
from sevkit.llm.graph import connected_components

from .conftest import prose

SPACE = r"[\x20\x09-\x0D]+"


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_copies(documents, empty):
    groups = defaultdict(list)
    for r in documents.collect():
        groups[re.sub(SPACE, " ", r["text"] or "")].append(r["doc_id"])
    got = by_id(exact_copies.group_copies(documents, block_bytes=16))
    for text, ids in groups.items():
        for i in ids:
            want = (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
            assert tuple(got[i])[1:] == want
    assert exact_copies.group_copies(empty).count() == 0


def test_exact_copies_of_repeated_rows_and_null_ids(spark):
    rows = spark.createDataFrame([(1, "x"), (1, "x"), (None, "x"), (None, "y")], "doc_id long, text string")
    got = exact_copies.group_copies(rows).collect()
    assert len(got) == 4 and sum(r["kept"] for r in got) == 2
    assert {r["keep_id"] for r in got} == {1, None}


def test_mix_comes_near_its_targets(documents, empty):
    sized = mixing.sized_rows(documents)
    taken = mixing.take(sized, mixing.plan_mix(sized, mixing.cyclic_weights(sized))).collect()
    words = {r["doc_id"]: len(re.findall(mixing.WORDS, r["text"] or "")) for r in documents.collect()}
    assert {r["id"]: r["size"] for r in taken} == words
    total, largest = Counter(), Counter()
    for r in taken:
        assert 0 <= r["copies"] <= 2
        total[r["source"]] += r["size"] * r["copies"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    for r in taken:
        assert abs(total[r["source"]] - r["target"]) <= largest[r["source"]] / 2 + 1
        assert r["target"] <= 2 * r["source_size"] + 1e-6
    assert sum({r["source"]: r["target"] for r in taken}.values()) == pytest.approx(1.5 * sum(words.values()))
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == documents.columns
    assert mixed.count() == sum(r["copies"] for r in taken)
    assert mixing.mix_documents(empty).count() == 0


def test_shards_are_even_and_stable():
    table = Counter(sharding.lookup_table(["a", "b", "c"], 101))
    assert max(table.values()) - min(table.values()) <= 1
    four, five = (sharding.lookup_table([f"s{i}" for i in range(n)]) for n in (40, 41))
    assert sum(a != b for a, b in zip(four, five)) < 0.1 * len(four)


def test_every_row_gets_a_shard(documents, empty):
    placed = sharding.assign_shards(documents.withColumn("shard", F.lit("old")), ["a", "b"], slots=101)
    assert placed.count() == documents.count() and {r["shard"] for r in placed.collect()} <= {0, 1}
    assert sharding.assign_shards(empty, ["a"], slots=101).count() == 0


@pytest.mark.parametrize("chars", [decontaminate.AUTOMATON_CHARS, 500])
def test_benchmark_passages(spark, documents, empty, monkeypatch, chars):
    monkeypatch.setattr(decontaminate, "AUTOMATON_CHARS", chars)
    items = [(1, prose(1, 120)), (2, "One, TWO!"), (3, None), (4, "..."), (5, " ".join(prose(2, 30_000).split()[500:530])), (6, prose(99, 40))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(min(1, len(w)), len(w) - 9)):
            windows[tuple(w[i : i + 10])].add(str(item))
    got = by_id(decontaminate.find_benchmark(documents, benchmark))
    for r in documents.collect():
        w, hit, found = words(r["text"]), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if ids := windows.get(tuple(w[i : i + size])):
                    hit |= set(range(i, i + size))
                    found |= ids
        row = got[r["doc_id"]]
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(w), len(hit), sorted(found))
        spanned = [x for a, b in row["spans"] for x in words((r["text"] or "").encode()[a:b].decode())]
        assert spanned == [w[i] for i in sorted(hit)]
    assert decontaminate.find_benchmark(empty, benchmark).count() == 0
    assert decontaminate.find_benchmark(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0


@pytest.mark.parametrize("text", ["voilà à la mer", "Хорошо хлеб Река", "公园 全部 很好", "Århus " + prose(8, 12) + " déjà"])
def test_benchmark_passages_in_any_script(spark, text):
    row = spark.createDataFrame([(1, f"before {text} after"), (2, "before after")], "doc_id long, text string")
    got = by_id(decontaminate.find_benchmark(row, spark.createDataFrame([(7, text)], "item_id long, text string")))
    assert (got[1]["n_hit"], got[1]["items"]) == (len(text.split()), ["7"])
    assert got[2]["n_hit"] == 0


def test_similar_documents(documents, spark, empty):
    family = [prose(7, 80).split() for _ in range(12)]
    for i, words in enumerate(family):
        words[5 * i] = f"edit{i}"
    more = spark.createDataFrame([(100 + i, " ".join(w)) for i, w in enumerate(family)], "doc_id long, text string")
    docs = documents.select("doc_id", "text").union(more)
    sets = {}
    for r in docs.collect():
        w = re.findall(mixing.WORDS, lower(r["text"]))
        sets[r["doc_id"]] = {tuple(w[i : i + 5]) for i in range(max(min(1, len(w)), len(w) - 4))}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    got = by_id(ngram_join.join_similar(docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(s), component[i]) for i, s in sets.items()}
    assert ngram_join.join_similar(empty).count() == 0


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_passages(documents, empty, keep_first):
    length, texts = 60, {r["doc_id"]: (r["text"] or "").encode() for r in documents.where("doc_id <> 7").collect()}
    places = defaultdict(list)
    for i, text in texts.items():
        for s in range(len(text) - length + 1):
            places[text[s : s + length]].append((i, s))
    gone = defaultdict(set)
    for found in places.values():
        for i, s in found if len(found) > 1 else ():
            gone[i] |= set(range(s, s + length))
    got = by_id(repeats.remove_repeats(documents.where("doc_id <> 7"), length=length, keep_first=keep_first))
    assert set(got) == set(texts)
    kept = {i: bytes(got[i]["kept"]) for i in got}
    if not keep_first:
        assert kept == {i: bytes(c for k, c in enumerate(t) if k not in gone[i]) for i, t in texts.items()}
    else:  # every passage still stands somewhere, and what never repeated stays
        assert sum(map(len, kept.values())) > sum(len(t) - len(gone[i]) for i, t in texts.items())
        assert all(len(kept[i]) == len(t) for i, t in texts.items() if not gone[i])
    assert repeats.remove_repeats(empty).count() == 0


def test_language_on_held_out_texts(spark, documents, empty):
    tongues = {"xx": "lorrim danque festal", "yy": "okko wubba jizzy", "zz": "ñoño ßtraß üçé"}
    rows = [(i, " ".join(tongues[t].split()[(i + k) % 3] for k in range(2 + i % 5)), t) for i in range(60) for t in tongues]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(table.where("doc_id < 40"))
    told = language.identify(table.where("doc_id >= 40"), model, ["lang"]).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in told) >= 0.95 * len(told)
    assert all(0 <= r["score"] <= 1 for r in told)
    got = by_id(language.identify(documents, model))
    assert {i for i, r in got.items() if r["lang_pred"] == "und"} == {4, 5, 6, 10}
    assert language.identify(empty, model).count() == 0
    assert {r["lang_pred"] for r in language.identify(documents, language.fit(empty)).collect()} == {"und"}


def test_codewords_differ():
    for n in (2, 3, 4, 20, 100):
        codes = language.codewords(n)
        assert len({tuple(c) for c in codes}) == n


def test_license_markup(spark, documents, empty):
    templates = {"free for {{2}} use [[by anyone]] at all": "free", "free for": "start"}
    texts = ["Free, for any good use at all", "free for use by anyone at all", "free for a b c use at all", "free for use by at all", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(licenses.find_licenses(table, templates))
    assert [sorted((m["label"], m["first"], m["last"]) for m in found[i]["matches"]) for i in range(5)] == [
        [("free", 0, 7), ("start", 0, 2)], [("free", 0, 7), ("start", 0, 2)], [("start", 0, 2)], [("start", 0, 2)], []]
    assert licenses.find_licenses(documents, licenses.TEMPLATES).where("size(matches) > 0").count() == 0
    assert licenses.find_licenses(empty, templates).count() == 0


def test_whole_license_texts(spark):
    full, holders = {}, "1999-2024, Ada Example and the Loom Project"  # made-up holders
    for template, label in license_texts.TEXTS.items():
        filled = template.replace("{{16}}", holders).replace("{{12}}", "the Loom Project").replace("{{8}}", "its makers").replace("{{1}}", "1.")
        full[label] = re.sub(r"\[\[|\]\]", "", filled)
    bare = {label: re.sub(r"^.*?(?=Permission|Redistribution)", "", text, flags=re.DOTALL) for label, text in full.items()}
    changed = {label: re.sub("(?i)liable", "answerable", text) for label, text in full.items()}
    texts = [f"Readme of a tool.\n\n{text}\nMore words." for group in (full, bare, changed) for text in group.values()]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(licenses.find_licenses(table, license_texts.TEXTS))
    labels = [[m["label"] for m in found[i]["matches"]] for i in range(len(texts))]
    assert labels == [[label] for label in full] * 2 + [[]] * len(full)
    assert all(found[i]["matches"][0]["first"] == 4 for i in range(len(full)))  # heading and holders belong to the text


def test_templates_begin_with_words():
    for template in ("{{2}} licence", "[[{{1}}]] licence", "[[licence]]"):
        with pytest.raises(ValueError):
            licenses.compile_templates({template: "x"})


def test_secrets(spark, documents, empty):
    # Made-up credentials.
    texts = ["é token = 'abc123' and PassWord:xy secret=zzzzzz", "AKIA" + "Q" * 16 + " " + "ab12" * 7, "api_key: " + "0f" * 15, "AKIAQQ", None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(secrets.find_secrets(table))
    for i, text in enumerate(texts):
        want = sorted((m.start(), k, m.end()) for k, rule in enumerate(secrets.BASE_RULES) for m in re.finditer(rule.pattern, text or "") if len(m[rule.group]) >= rule.least)
        assert [tuple(s) for s in got[i]["spans"]] == want
    assert secrets.find_secrets(documents).count() == documents.count()
    assert secrets.find_secrets(empty).count() == 0


def test_trigram_query():
    assert secrets.trigram_query("[0-9a-f]{24,}") == []
    assert secrets.trigram_query("(abcd|xyz)[0-9]+") == [[["abc", "bcd"], ["xyz"]]]


def test_fuzzy_lines(spark, documents, empty):
    line = prose(5, 60)
    texts = [line + "\nshort", "own words stand here\n" + line.upper(), line.replace(" ", ", ") + ".\nshort", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = fuzzy_lines.repeated_lines(table)
    assert {i: r["repeats"] for i, r in by_id(found).items()} == {0: [], 1: [1], 2: [0, 1], 3: []}
    assert [r["text"] for r in fuzzy_lines.drop_lines(table, found).orderBy("doc_id").collect()] == [texts[0], "own words stand here", "", None]
    assert fuzzy_lines.repeated_lines(documents).count() == documents.count()
    assert fuzzy_lines.repeated_lines(empty).count() == 0


def repeats_of(spark, lines):
    table = spark.createDataFrame([(0, "\n".join(lines))], "doc_id long, text string")
    return fuzzy_lines.repeated_lines(table).first()["repeats"]


def test_short_and_unspaced_lines_repeat(spark):
    assert repeats_of(spark, ["Home", "关于我们的公司和产品", "", "* * *", "home", "关于我们的公司和产品", "", "* * *", "----", " "]) == [4, 5, 7]


def test_keys_of_lines_are_made_without_a_shuffle(spark, documents, capsys):
    keys = fuzzy_lines.line_keys(documents.select("text"))
    keys.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    blocks = keys.groupBy("key").agg(F.count("*").alias("n"), F.countDistinct("block").alias("blocks")).collect()
    assert blocks and all(fuzzy_lines.KEYS <= r["blocks"] <= fuzzy_lines.KEYS + 4 for r in blocks)


def test_normalised_lines():
    text = "  Über, 12 km!\n\n- -\t= \n«Ήλιος»  ΟΔΟΣ\r\n \nx"
    lines = fuzzy_lines._Lines.of(text.encode())
    assert lines.texts() == ["über 12 km", "", "- -\t=", "ήλιος οδος", "", "x"]
    unspaced = fuzzy_lines._Lines.of("ab关于我 c\n们".encode())
    assert ["".join(map(chr, unspaced.chars[a:b])) for a, b in zip(*unspaced.words())] == ["ab关于", "于我", "我", "c", "们"]


def test_lines_with_other_figures_stay(spark):
    assert repeats_of(spark, ["Revenue in 2019 was 1,204 units", "Revenue in 2020 was 3,977 units", "revenue in 2019 was 1,204 units."]) == [2]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_edits_of_long_lines():
    a = prose(3, 12)
    for b in (a, a[5:], a[:40] + "xyz" + a[42:], prose(4, 12), a[::-1], "b"):
        edits = distance(a, b)
        assert [fuzzy_lines.within_edits(a, b, most) for most in (edits - 1, edits, edits + 9)] == [False, True, True]


def test_near_lines_are_found(spark):
    """Lines of 2 to 40 words, each followed by a copy with one to four changed words."""
    lines, near = [], []
    for seed in range(160):
        words = re.sub(r"\d", "", prose(1000 + seed, 2 + seed % 39)).split()
        words = [w + "abcdefghijklmnop"[(seed * 7 + 3 * i) % 16] + "qrstuvwxyz"[(seed + i * i) % 10] for i, w in enumerate(words)]
        copy = list(words)
        for k in range(1 + seed % 4):
            i = (seed * 31 + k * 11) % len(copy)
            copy[i] = copy[i][:-2] + "é"
        a, b = " ".join(words), " ".join(copy)
        if distance(a, b) <= max(len(a), len(b)) // 10:
            near.append(len(lines) + 1)
        lines += [a, b]
    found = repeats_of(spark, lines)
    assert len(near) > 100 and set(found) <= set(near)
    assert len(found) >= 0.98 * len(near)


def test_components(spark):
    links = [(5, 4), (4, 3), (3, 9), (7, 8), (8, 8), (None, 1), (20, 21), (21, 22), (22, 23), (23, 24), (24, 20)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == {3: 3, 4: 3, 5: 3, 9: 3, 7: 7, 8: 7, **dict.fromkeys(range(20, 25), 20)}
