"""Plain versions of the corpus operators, to compare results on small tables."""

import hashlib
import re
from collections import Counter, defaultdict


def sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def near_duplicates(docs, size=4):
    sets = {}
    for doc_id, text in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        n = min(size, len(words))
        sets[doc_id] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()
    holders = defaultdict(set)
    for doc_id, shingles in sets.items():
        for shingle in shingles:
            holders[shingle].add(doc_id)
    group = {d: d for d in sets}

    def find(d):
        while group[d] != d:
            d = group[d]
        return d

    for doc_id, shingles in sets.items():
        for other, common in Counter(o for s in shingles for o in holders[s] if o < doc_id).items():
            if 100 * common >= 80 * (len(shingles) + len(sets[other]) - common):
                a, b = find(doc_id), find(other)
                group[max(a, b)] = min(a, b)
    return {(d, len(sets[d]), find(d), find(d) == d) for d in sets}


def statistics(docs):
    rows = set()
    for doc_id, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        rows.add((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                  len(lines) - len(set(lines)), len(repeated),
                  len(words) < 50 or 100 * len(repeated) > 50 * len(words)))
    return rows


def repeated_passages(docs, size=100):
    seen, rows = set(), set()
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - size + 1):
            window = data[i:i + size]
            if window in seen:
                gone[i:i + size] = b"\1" * size
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        rows.add((doc_id, len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), sha(kept)))
    return rows


def repeated_lines(docs):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip("\x20\x09\x0a\x0b\x0c\x0d"))

    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    rows = set()
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == doc_id]
        rows.add((doc_id, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    return rows


def contamination(docs, items, size=10):
    def words(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    windows = defaultdict(set)
    for item_id, text in items:
        found = words(text)
        n = min(size, len(found))
        for i in range(len(found) - n + 1 if n else 0):
            windows[tuple(found[i:i + n])].add(str(item_id))
    lengths = {len(w) for w in windows}
    rows = set()
    for doc_id, text in docs:
        found, hit, names = words(text), set(), set()
        for n in lengths:
            for i in range(len(found) - n + 1):
                if tuple(found[i:i + n]) in windows:
                    names |= windows[tuple(found[i:i + n])]
                    hit.update(range(i, i + n))
        rows.add((doc_id, len(found), len(hit), len(names), sha(",".join(sorted(names))), bool(hit)))
    return rows


def conversations(turns):
    found = defaultdict(list)
    for conv_id, turn, role, text in turns:
        found[conv_id].append((turn, role or "", text or ""))
    rows = set()
    for conv_id, rest in found.items():
        rest.sort()
        learned = "".join(t for _, r, t in rest if r == "assistant")
        rows.add((conv_id, len(rest), sha("".join(f"{r}\n{t}\n" for _, r, t in rest)), len(learned), sha(learned)))
    return rows


def pieces(docs, model_file):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    encoded = [(d, model.encode(t or "")) for d, t in docs]
    return {(d, len(ids), sha(",".join(map(str, ids))), sha(model.decode(ids) if ids else "")) for d, ids in encoded}


def token_files(docs, tokenizer_file):
    import zlib
    from array import array

    from tokenizers import Tokenizer

    tokenizer, start, rows = Tokenizer.from_file(tokenizer_file), 0, set()
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        rows.add((doc_id, start, len(ids), zlib.crc32(array("I", ids).tobytes())))
        start += len(ids)
    return rows
