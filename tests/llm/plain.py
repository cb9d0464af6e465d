"""The corpus operators by brute force, one document at a time."""

import re
import zlib
from collections import Counter
from functools import cache

import numpy as np
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from reelwise.llm.tokenizing import tokenizer_path


@cache
def _tokenizer(file_name):
    return Tokenizer.from_file(tokenizer_path(file_name))


def token_ids(file_name, text):
    return _tokenizer(file_name).encode(text or "", add_special_tokens=False).ids


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def quality_counts(text):
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    found = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    phrases = [tuple(found[at : at + 5]) for at in range(len(found) - 4)]
    seen = Counter(phrases)
    repeated = {
        at + k
        for at, phrase in enumerate(phrases)
        if seen[phrase] > 1
        for k in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(found),
        sum(map(len, found)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def base_spans(text):
    """The certain spans of personal data, ordered by start and then kind."""

    def digits(value):
        return [int(character) for character in value if character.isdigit()]

    def is_card(value):
        total = sum(
            sum(divmod(digit << at % 2, 10))
            for at, digit in enumerate(reversed(digits(value)))
        )
        return 12 <= len(digits(value)) <= 19 and total % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": ("[0-9]([ -]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(digits(value)) <= 15,
        ),
    }
    found = []
    for kind, (pattern, holds) in kinds.items():
        found += [
            (kind, *match.span())
            for match in re.finditer(pattern, text or "")
            if holds(match[0])
        ]
    return sorted(found, key=lambda span: span[1])


def simhash(text):
    found = words(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
    shingles = [
        " ".join(found[at : at + 4]) for at in range(max(len(found) - 3, bool(found)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def components(prints, max_distance):
    """For each unsigned fingerprint, the index of the first that a chain of links reaches."""
    values = np.array(prints, np.uint64)
    labels = np.full(len(values), -1)
    for first in range(len(values)):
        reached = [first] if labels[first] < 0 else []
        while reached:
            near = np.flatnonzero(
                (np.bitwise_count(values ^ values[reached.pop()]) <= max_distance)
                & (labels < 0)
            )
            labels[near] = first
            reached += near.tolist()
    return labels.tolist()


def best_fit_loads(lengths, capacity):
    """How full the sequences end up when each piece in turn, longest first, goes into the tightest that fits."""
    loads = []
    for length in sorted(lengths, reverse=True):
        fitting = [at for at, load in enumerate(loads) if load + length <= capacity]
        if fitting:
            loads[max(fitting, key=loads.__getitem__)] += length
        else:
            loads.append(length)
    return sorted(loads)


def mix_targets(sizes, weights, total, max_copies):
    """Share the total by weight, and the excess of every source over its cap again, until there is none."""
    caps, capped = {source: max_copies * size for source, size in sizes.items()}, {}
    while True:
        rest = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        per_weight = (total - sum(capped.values())) / (sum(rest.values()) or 1)
        over = {
            source: caps[source]
            for source in rest
            if rest[source] * per_weight > caps[source]
        }
        if not over:
            return capped | {
                source: weight * per_weight for source, weight in rest.items()
            }
        capped |= over


def weighted_jaccard(text, other, term_words):
    def bag(of):
        found = words((of or "").lower())
        return Counter(
            tuple(found[at : at + term_words])
            for at in range(max(len(found) - term_words + 1, 1))
        )

    return (bag(text) & bag(other)).total() / (bag(text) | bag(other)).total()


def personalised_rank(links, seeds, damping, n_steps):
    links = {
        (host, linked)
        for host, linked in links
        if None not in (host, linked) and host != linked
    }
    degrees = Counter(host for host, _ in links)
    scores = Counter(dict.fromkeys(seeds, 1 - damping))
    for _ in range(n_steps):
        earlier = scores
        scores = Counter(dict.fromkeys(seeds, 1 - damping))
        for host, linked in links:
            scores[linked] += damping * earlier[host] / degrees[host]
    return scores
