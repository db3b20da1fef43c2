"""Naive reference implementations of the corpus operators. Documents are a dict from id to text."""

import re
import string
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate, combinations, groupby
from math import log, prod

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_WORD = r"[^\x20\x09-\x0D]+"


def quality_counts(text):
    text = text or ""
    words = re.findall(_WORD, text)
    lines = [line for line in text.split("\n") if re.search(_WORD, line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * num_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def naive_line_dedup(docs, min_chars, min_documents=10):
    doc_frequencies = Counter(
        line for text in docs.values() for line in set((text or "").split("\n"))
    )
    seen, result = set(), {}
    for doc_id, text in sorted(docs.items()):
        lines = (text or "").split("\n")
        nonblank_indices = [n for n, line in enumerate(lines) if re.search(_WORD, line)]
        removed = set()
        for first, end in combinations(range(len(nonblank_indices) + 1), 2):
            run = tuple(lines[n] for n in nonblank_indices[first:end])
            is_frequent = all(doc_frequencies[line] >= min_documents for line in run)
            if run in seen and (is_frequent or sum(map(len, run)) >= min_chars):
                removed.update(
                    range(nonblank_indices[first], nonblank_indices[end - 1] + 1)
                )
            seen.add(run)
        deduped_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        result[doc_id] = (
            text and deduped_text,
            [(start, end - 1) for start, end in _consecutive_ranges(removed)],
        )
    return result


def naive_substring_dedup(docs, window):
    seen, result = set(), {}
    for doc_id, text in sorted(docs.items()):
        data = (text or "").encode()
        windows = [data[n : n + window] for n in range(len(data) - window + 1)]
        removed = set().union(
            *(range(n, n + window) for n, w in enumerate(windows) if w in seen)
        )
        seen.update(windows)
        result[doc_id] = (
            bytes(b for n, b in enumerate(data) if n not in removed),
            _consecutive_ranges(removed),
        )
    return result


def shingles(text, width):
    words = re.findall(_WORD, (text or "").translate(_LOWER))
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def near_duplicate_groups(docs, width, threshold_pct):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in docs.items()}
    edges = [
        (a_id, b_id)
        for (a_id, a), (b_id, b) in combinations(shingle_sets.items(), 2)
        if a and b and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b))
        if (100 + threshold_pct) * len(a & b) >= threshold_pct * (len(a) + len(b))
    ]
    component_ids = components(edges)
    return {
        doc_id: (len(shingle_set), component_ids.get(doc_id, doc_id))
        for doc_id, shingle_set in shingle_sets.items()
    }


def components(edges):
    neighbours, component_ids = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def contamination(docs, items, window=13):
    def tokenize(text):
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
            )
        )

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for n in range(max(len(words) - window + 1, bool(words))):
            ngram_index[words[n : n + window]].add(item_id)
    sizes = {len(words) for words in ngram_index}
    result = {}
    for doc_id, text in docs.items():
        words, matched_positions, matched_ids = tokenize(text), set(), set()
        for size in sizes:
            for n in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[n : n + size]):
                    matched_positions.update(range(n, n + size))
                    matched_ids |= item_ids
        result[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(map(str, matched_ids - {None})),
        )
    return result


def url_verdict(url, rules):
    without_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", without_scheme)[0]
    host, path = (
        host.translate(_LOWER),
        re.split("[?#]", without_scheme[len(host) :])[0],
    )
    matching_rules = [
        (len(domain + prefix), len(domain), action == "block", domain + prefix, action)
        for action, domain, prefix in rules
        if (host == domain or host.endswith(f".{domain}")) and path.startswith(prefix)
    ]
    return host, path, *(max(matching_rules)[3:] if matching_rules else (None, "allow"))


def compute_digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(*fields):
    return compute_digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields)
    )


def build_merkle_tree(nodes, fanout):
    """Return the Merkle root and each leaf's proof: its left and right siblings at every level."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, pos in zip(proofs, positions):
            first = pos - pos % fanout
            proof.append(
                ("".join(nodes[first:pos]), "".join(nodes[pos + 1 : first + fanout]))
            )
        nodes = [
            compute_digest(*nodes[pos : pos + fanout])
            for pos in range(0, len(nodes), fanout)
        ]
        positions = [pos // fanout for pos in positions]
    return nodes[0], proofs


def compute_root_from_proof(leaf, proof):
    for left, right in proof:
        leaf = compute_digest(left, leaf, right)
    return leaf


def manifest(rows, fanout=2):
    """Return (id, leaf, subroot, root, proof) for each (id, source, language, length, text) row."""
    leaves_by_language = defaultdict(list)
    for row in rows:
        doc_id, _, language, *_ = row
        key = language is not None, (language or "").encode()
        leaves_by_language[key].append(
            (doc_id is not None, doc_id, compute_leaf_hash(*row))
        )
    groups = [sorted(leaves_by_language[key]) for key in sorted(leaves_by_language)]
    subtrees = [
        build_merkle_tree([leaf for *_, leaf in group], fanout) for group in groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (doc_id, leaf, subroot, root, leaf_proof + subroot_proof)
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for (_, doc_id, leaf), leaf_proof in zip(group, leaf_proofs)
    ]


def token_groups(text, byte_tokenizer, sp_tokenizer):
    """Encode the full text with both tokenizers and pair up the id runs covering the same bytes."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(b): b for b in printable} | {
        chr(256 + n): b for n, b in enumerate(non_printable)
    }

    def piece_to_bytes(piece):
        is_byte = re.fullmatch("<0x..>", piece)
        return (
            bytes([int(piece[1:-1], 16)])
            if is_byte
            else piece.replace("\u2581", " ").encode()
        )

    prefixed_text = f" {text or ''}"
    encoded = byte_tokenizer.encode(prefixed_text, add_special_tokens=False)
    b_ids = sp_tokenizer.encode(text or "")
    a_bytes = [bytes(map(char_to_byte.get, token)) for token in encoded.tokens]
    b_bytes = [piece_to_bytes(sp_tokenizer.id_to_piece(token_id)) for token_id in b_ids]
    if not b"".join(a_bytes) == b"".join(b_bytes) == prefixed_text.encode():
        return []
    a_ends, b_ends = (
        {end: n for n, end in enumerate(accumulate(map(len, token_bytes), initial=0))}
        for token_bytes in (a_bytes, b_bytes)
    )
    a_ids = encoded.ids
    boundaries = sorted(a_ends.keys() & b_ends.keys())
    return [
        (a_ids[a_ends[x] : a_ends[y]], b_ids[b_ends[x] : b_ends[y]])
        for x, y in zip(boundaries, boundaries[1:])
    ]


def alignments(texts, byte_tokenizer, sp_tokenizer):
    """Return each text's two token counts, link and best-link counts, summed link frequency, and groups."""
    aligned = [token_groups(text, byte_tokenizer, sp_tokenizer) for text in texts]
    link_counts = Counter((a[-1], b[-1]) for groups in aligned for a, b in groups)
    max_counts = Counter()
    for (_, b_id), count in link_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return [
        (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            sum(link_counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups),
            sum(link_counts[a[-1], b[-1]] for a, b in groups),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )
        for groups in aligned
    ]


def _consecutive_ranges(numbers):
    runs = groupby(enumerate(sorted(numbers)), key=lambda pair: pair[1] - pair[0])
    return [
        (run[0][1], run[-1][1] + 1) for run in (list(members) for _, members in runs)
    ]


def pattern_matches(text):
    """Return (kind, start, end) for every secret assignment, access key id and hex string."""
    name_pattern = "|".join(
        "".join(f"[{letter}{letter.upper()}]" for letter in name)
        for name in ("password", "passwd", "secret", "token", "api_key", "apikey")
    )
    rules = [
        (
            "assign",
            rf"""(?:{name_pattern})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            8,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    ]
    matches = [
        (kind, *match.span())
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(matches, key=lambda match: match[1])


def toxicity_margins(examples, texts, toxic_weight=0.02):
    """Return per-word log-likelihood ratios under Kneser-Ney models fit on labelled a-z texts."""

    def word_trigrams(text):
        words = ["", "", *text.split()]
        return list(zip(words, words[1:], words[2:]))

    def char_ngrams(word):
        return [f"{'^' * 8}{word} "[pos : pos + 9] for pos in range(len(word) + 1)]

    def build_ngram_model(counts, discount):
        context_totals = Counter()
        backoff_mass = Counter()
        for ngram, count in counts.items():
            context_totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += min(count, discount)

        def probability(ngram, lower_order_prob):
            discounted_count = max(counts[ngram] - discount, 0)
            total = context_totals[ngram[:-1]]
            return (
                (discounted_count + backoff_mass[ngram[:-1]] * lower_order_prob) / total
                if total
                else lower_order_prob
            )

        return probability

    def with_lower_orders(counts):
        bigram_counts = Counter(ngram[1:] for ngram in counts)
        return [Counter(ngram[1:] for ngram in bigram_counts), bigram_counts, counts]

    def interpolate(ngram_models, ngram, probability):
        for order, model in enumerate(ngram_models, 1):
            probability = model(ngram[-order:], probability)
        return probability

    models, seen_char_ngrams = [], set()
    for label in (0, 1):
        trigram_counts = Counter(
            ngram
            for text, text_label in examples
            if text_label == label
            for ngram in {*word_trigrams(text)}
        )
        count_tables, char_counts = with_lower_orders(trigram_counts), Counter()
        for (word,), count in count_tables[0].items():
            char_counts.update(char_ngrams(word) * min(count, 3))
        models.append(
            (
                [build_ngram_model(table, 3) for table in count_tables],
                build_ngram_model(char_counts, 3),
            )
        )
        seen_char_ngrams.update(char_counts)
    shared_models = [
        build_ngram_model(table, 0.75)
        for table in with_lower_orders(Counter(g[-3:] for g in seen_char_ngrams))
    ]

    def likelihood(ngram, word_models, char_model):
        char_probs = (
            char_model(chars, interpolate(shared_models, chars, 1 / 128))
            for chars in char_ngrams(ngram[-1])
        )
        return interpolate(word_models, ngram, prod(char_probs))

    def compute_margin(text):
        likelihoods = [
            [likelihood(ngram, *model) for model in models]
            for ngram in word_trigrams(text)
        ]
        toxic_log_prob = sum(
            log((1 - toxic_weight) * p_clean + toxic_weight * p_toxic)
            for p_clean, p_toxic in likelihoods
        )
        return (toxic_log_prob - sum(log(p_clean) for p_clean, _ in likelihoods)) / (
            len(likelihoods) + 20
        )

    return list(map(compute_margin, texts))
