"""A plain-Python version of the analysis, written from the rules, for comparison.

It reads collected rows, parses bodies with expat (no namespace processing) and
follows each rule step by step with no Spark involved. It is meant for the small
test tables only.
"""

import hashlib
import re
import unicodedata

from tests.test_feeds import _parse_plain_xml

AGGREGATOR, ATOM_HOST, NO_BODY = "news.aggregator.example", "threads.forum.example", "wire.quotes.example"
ANCHOR = re.compile(r'<a\s[^>]*?href\s*=\s*"([^"]*)"[^>]*>(.*?)</a>', re.S | re.I)
WS = " \t\n\r\x0b\x0c"
ABBREVIATIONS = {"Mr.", "Mrs.", "Ms.", "Dr.", "St.", "Jr.", "Sr."}
SKIP_TYPES = {"CARDINAL", "ORDINAL", "PERCENT", "WORK_OF_ART", "DATE"}


def _kids(node, name):
    return [c for c in node["children"] if c["name"] == name]


def _text(node):
    return "" if node is None else "".join(node["text"]).strip(WS)


def _first(node, name):
    found = _kids(node, name)
    return found[0] if found else None


def _rss(doc, body=True):
    entries = [i for c in _kids(doc, "channel") for i in _kids(c, "item")] + _kids(doc, "item")
    return [(p, 0, False, _text(_first(e, "link")), _text(_first(e, "title")), _text(_first(e, "description")) if body else "")
            for p, e in enumerate(entries)]


def _atom(doc):
    out = []
    for p, e in enumerate(_kids(doc, "entry")):
        link = _first(e, "link")
        out.append((p, 0, False, "" if link is None else link["attrs"].get("href", "").strip(WS),
                    _text(_first(e, "title")), _text(_first(e, "content"))))
    return out


def _aggregator(doc):
    out = []
    entries = [i for c in _kids(doc, "channel") for i in _kids(c, "item")] + _kids(doc, "item")
    for p, e in enumerate(entries):
        out.append((p, 0, False, _text(_first(e, "link")), _text(_first(e, "title")), ""))
        anchors = ANCHOR.findall(_text(_first(e, "description")) if _first(e, "description") is not None else "")
        for j, (href, inner) in enumerate(anchors[:-1]):
            out.append((p, j + 1, True, href.strip(WS), re.sub(r"<[^>]+>", "", inner).strip(WS), ""))
    return out


def parse(row):
    """(reason, items) of one payload row."""
    body = row["body"]
    if row["status"] != 200:
        return "status", []
    doc = _parse_plain_xml(body) if body else None
    if doc is None:
        return "malformed", []
    url = row["feed_url"]
    if ATOM_HOST in url:
        items = _atom(doc)
    elif AGGREGATOR in url:
        items = _aggregator(doc)
    elif NO_BODY in url:
        items = _rss(doc, body=False)
    else:
        items = _rss(doc) or _atom(doc)
    if row["category"] is None:
        return "no_category", items
    return (None if items else "empty"), items


def strip_markup(s):
    return re.sub(r"(?:<[^>]+>|[ \t\n\r\x0b\x0c])+", " ", s).strip(" ")


def sentences(body):
    head = strip_markup(body)[:300]
    pieces, start = [], 0
    for m in re.finditer(r"[.!?](?=[ \t\n\r\x0b\x0c])", head):
        end = m.end()
        tok_start = end - 1
        while tok_start > 0 and head[tok_start - 1] not in WS:
            tok_start -= 1
        token = head[tok_start:end]
        if token in ABBREVIATIONS or "." in token[:-1]:
            continue
        pieces.append(head[start:end])
        rest = re.match(r"[ \t\n\r\x0b\x0c]+", head[end:])
        start = end + (rest.end() if rest else 0)
    pieces.append(head[start:])
    return [p.strip(" ") for p in pieces if len(p.strip(" ")) > 10]


def scrub(s):
    s = re.sub(r"[ \t\n\r\x0b\x0c]*&[^ \t\n\r\x0b\x0c]*;[ \t\n\r\x0b\x0c]*", " ", s)
    s = re.sub(r"\bhttps?://[^ \t\n\r\x0b\x0c]+\b", " ", s)
    return s.strip(" ")


def stable_id(s):
    return int(hashlib.sha256(s.encode("utf-8")).hexdigest()[:15], 16)


def contents(payload_rows):
    seen, items = set(), []
    accepted_cycles = {}
    for r in payload_rows:
        if r["payload_id"] in seen:
            continue
        seen.add(r["payload_id"])
        reason, found = parse(r)
        if reason is None:
            accepted_cycles[r["category"]] = max(accepted_cycles.get(r["category"], -1), r["cycle_id"])
            items += [(r, it) for it in found]
    best = {}
    for r, (pos, rel_pos, rel, url, title, body) in items:
        if r["cycle_id"] != accepted_cycles[r["category"]]:
            continue
        key = (r["category"], url)
        order = (rel, r["feed_url"], pos, rel_pos, r["payload_id"])
        if key not in best or order < best[key][0]:
            best[key] = (order, rel, url, title, body, r["cycle_id"])
    texts = []
    for (category, url), (_, rel, _, title, body, cycle) in best.items():
        t = strip_markup(title)
        if not rel and AGGREGATOR in url:
            t = re.sub(r"[-|][^-|]*$", "", t)
        parts = [("title", 0, t)] + [("description", i + 1, s) for i, s in enumerate(sentences(body))]
        for kind, pos, text in parts:
            text = scrub(text)
            if text:
                texts.append({"category": category, "url": url, "text_type": kind, "pos": pos, "text": text,
                              "text_id": stable_id(f"{url}\n{kind}\n{pos}"), "link_id": stable_id(url)})
    return texts


def _word(ch):
    cat = unicodedata.category(ch)
    return cat.startswith("L") or cat == "Nd"


def find_terms(text, terms):
    out, i = [], 0
    while i < len(text):
        best = None
        for t in terms:
            if text.startswith(t, i):
                end = i + len(t)
                if (i == 0 or not _word(text[i - 1])) and (end == len(text) or not _word(text[end])):
                    if best is None or len(t) > len(best):
                        best = t
        if best:
            out.append((i, best))
            i += len(best)
        else:
            i += 1
    return out


ALIASES = {"Us": "United States", "U.s": "United States", "U.s.a": "United States", "Usa": "United States",
           "United States Of America": "United States", "Uk": "United Kingdom", "U.k": "United Kingdom",
           "Eu": "European Union", "E.u": "European Union", "Covid-19": "COVID", "Covid": "COVID",
           "Un": "United Nations", "U.n": "United Nations", "Nato": "North Atlantic Treaty Organization",
           "Biden": "Joe Biden", "Tesla": "Tesla Inc", "TSLA": "Tesla Inc", "Russian": "Russia",
           "Russians": "Russia", "Chinese": "China", "Ukrainian": "Ukraine"}


def canonical(name, stoplist):
    name = re.sub(r"\W+$|^\W+", "", name, flags=re.A)
    if name.lower() in stoplist:
        return None
    name = " ".join(w[:1].upper() + w[1:].lower() for w in name.split(" "))
    if name == "":
        return None
    name = re.sub(r"(['’]s)+$", "", re.sub(r"^(The \s*)+", "", name))
    if name in ALIASES:
        return ALIASES[name]
    return name.upper() if len(name) <= 3 else name


def report(payload_rows, lexicon_rows, stoplist, phrases):
    texts = contents(payload_rows)
    labels = {}
    for r in lexicon_rows:
        if r["kind"] == "entity":
            labels[r["term"]] = min(labels.get(r["term"], r["label"]), r["label"])
    weights = {}
    for r in lexicon_rows:
        if r["kind"] == "sentiment":
            key = (r["term"].lower(), r["label"])
            weights.setdefault(key, None)
            if r["weight"] is not None:
                weights[key] = r["weight"] if weights[key] is None else max(weights[key], r["weight"])
    net = {}
    for (term, label), w in weights.items():
        signed = 0.0 if w is None else (w if label == "pos" else -w if label == "neg" else 0.0)
        net[term] = net.get(term, 0.0) + signed
    articles = {}
    for t in texts:
        score = sum(net.get(tok.lower(), 0.0) for tok in re.findall(r"[^\W\d_]+", t["text"]))
        label = "pos" if score > 0 else "neg"
        if len(t["text"]) - 1 > 4:
            a = articles.setdefault((t["category"], t["url"]), {"votes": {}, "title": None})
            a["votes"][label] = a["votes"].get(label, 0) + (2 if t["text_type"] == "title" else 1)
            if t["text_type"] == "title":
                a["title"] = (t, label)
    mentions, pages, winners = [], {}, {}
    for (category, url), a in articles.items():
        if a["title"] is None:
            continue
        title, title_label = a["title"]
        win = min(a["votes"], key=lambda l: (-a["votes"][l], l != title_label, l))
        voted = (win, a["votes"][win])
        if any(p in title["text"].lower() for p in phrases):
            win = "neg"
        winners[(category, title["text_id"])] = (voted[0], voted[1], win, a["votes"])
        for begin, term in find_terms(title["text"], labels):
            kind = labels[term]
            if kind in SKIP_TYPES:
                continue
            name = canonical(term, stoplist)
            if name is not None:
                mentions.append((category, name, kind, title["text_id"], win))
                pages.setdefault((category, name, win), set()).add((title["text_id"], title["text"], url))
    out = {}
    for category, name, kind, text_id, sentiment in mentions:
        e = out.setdefault((category, name), {"types": {}, "pos": set(), "neg": set(), "all": set()})
        e["types"][kind] = e["types"].get(kind, 0) + 1
        e["all"].add(text_id)
        if sentiment in ("pos", "neg"):
            e[sentiment].add(text_id)
    report_rows = {
        key: (min(e["types"], key=lambda k: (-e["types"][k], k)), sorted(e["pos"]), sorted(e["neg"]),
              len(e["all"]), len(e["pos"]), len(e["neg"]))
        for key, e in out.items()
    }
    first_pages = {key: sorted(rows)[:100] for key, rows in pages.items() if key[2] in ("pos", "neg")}
    return report_rows, texts, first_pages, winners


def survivors(payload_rows):
    """(category, url) -> (payload_id, item_pos, related_pos) of each current item."""
    seen, accepted_cycles, items = set(), {}, []
    for r in payload_rows:
        if r["payload_id"] in seen:
            continue
        seen.add(r["payload_id"])
        reason, found = parse(r)
        if reason is None:
            accepted_cycles[r["category"]] = max(accepted_cycles.get(r["category"], -1), r["cycle_id"])
            items += [(r, it) for it in found]
    best = {}
    for r, (pos, rel_pos, rel, url, _, _) in items:
        if r["cycle_id"] != accepted_cycles[r["category"]]:
            continue
        order = (rel, r["feed_url"], pos, rel_pos, r["payload_id"])
        key = (r["category"], url)
        if key not in best or order < best[key]:
            best[key] = order
    return {k: (v[4], v[2], v[3]) for k, v in best.items()}


def reasons(payload_rows):
    out = {}
    for r in payload_rows:
        out[r["payload_id"]] = parse(r)[0]
    return out


def cycle_stamps(payload_rows):
    """Last-updated key per category: long display form of the newest accepted cycle's latest fetch."""
    from zoneinfo import ZoneInfo

    latest = {}
    for r in payload_rows:
        if parse(r)[0] is None:
            key = (r["category"], r["cycle_id"])
            latest[key] = max(latest.get(key, r["fetched_at"]), r["fetched_at"])
    newest = {}
    for (category, cycle), ts in latest.items():
        if category not in newest or cycle > newest[category][0]:
            newest[category] = (cycle, ts)
    zone = ZoneInfo("America/Los_Angeles")
    out = {}
    for category, (_, ts) in newest.items():
        local = ts.astimezone(zone)
        hour = local.hour % 12 or 12
        out[f"{category}_page_analysis_last_updated"] = f"{local:%b} {local.day}, {local.year}, {hour}:{local:%M:%S} {local:%p}"
    return out


def _first_title(node):
    if node["name"] == "title":
        return node
    for c in node["children"]:
        found = _first_title(c)
        if found is not None:
            return found
    return None


def sources(payload_rows):
    """(category, url) -> (feed_id, title, last_scraped) of each current-cycle feed."""
    parsed, seen = [], set()
    for r in payload_rows:
        if r["payload_id"] in seen:
            continue
        seen.add(r["payload_id"])
        if parse(r)[0] is None:
            parsed.append(r)
    newest = {}
    for r in parsed:
        newest[r["category"]] = max(newest.get(r["category"], -1), r["cycle_id"])
    best = {}
    for r in parsed:
        if r["cycle_id"] != newest[r["category"]]:
            continue
        key = (r["category"], r["feed_url"])
        if key not in best or (r["fetched_at"], r["payload_id"]) > (best[key]["fetched_at"], best[key]["payload_id"]):
            best[key] = r
    out = {}
    for (category, url), r in best.items():
        title = _text(_first_title(_parse_plain_xml(r["body"])))
        out[(category, url)] = (stable_id(url), title or url, r["fetched_at"])
    return out


def title_entities(texts, lexicon_rows, stoplist):
    """(extracted, filtered, canonical) entity rows of every title, keyed by (category, text_id, begin)."""
    labels = {}
    for r in lexicon_rows:
        if r["kind"] == "entity":
            labels[r["term"]] = min(labels.get(r["term"], r["label"]), r["label"])
    extracted, filtered, canon = {}, {}, {}
    for t in texts:
        if t["text_type"] != "title":
            continue
        for begin, term in find_terms(t["text"], labels):
            k = (t["category"], t["text_id"], begin)
            kind = labels[term]
            extracted[k] = (term, kind)
            if kind in SKIP_TYPES:
                continue
            trimmed = re.sub(r"\W+$|^\W+", "", term, flags=re.A)
            if trimmed.lower() in stoplist:
                continue
            titled = " ".join(w[:1].upper() + w[1:].lower() for w in trimmed.split(" "))
            if titled == "":
                continue
            filtered[k] = (titled, kind)
            canon[k] = (canonical(term, stoplist), kind)
    return extracted, filtered, canon


def text_scores(texts, lexicon_rows):
    """(category, text_id) -> (score, label) by the lexicon rules."""
    weights = {}
    for r in lexicon_rows:
        if r["kind"] == "sentiment":
            key = (r["term"].lower(), r["label"])
            weights.setdefault(key, None)
            if r["weight"] is not None:
                weights[key] = r["weight"] if weights[key] is None else max(weights[key], r["weight"])
    net = {}
    for (term, label), w in weights.items():
        net[term] = net.get(term, 0.0) + (0.0 if w is None else (w if label == "pos" else -w if label == "neg" else 0.0))
    out = {}
    for t in texts:
        score = sum(net.get(tok.lower(), 0.0) for tok in re.findall(r"[^\W\d_]+", t["text"]))
        out[(t["category"], t["text_id"])] = (score, "POSITIVE" if score > 0 else "NEGATIVE")
    return out


def rankings(report_rows, k=8):
    """Positivity per entity and the top k of each category by mentions, then name."""
    scores = {key: round(v[4] / v[3] * 100) for key, v in report_rows.items()}
    top = {}
    for category in {c for c, _ in report_rows}:
        names = sorted((n for c, n in report_rows if c == category), key=lambda n: (-report_rows[(category, n)][3], n.encode()))
        for rank, name in enumerate(names[:k], 1):
            top[(category, rank)] = (name, scores[(category, name)])
    return scores, top
