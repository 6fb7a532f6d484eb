"""Byte-pair encoding (BPE) by dynamic programming over prefixes, in time linear in the word length.

Removing the last token from a valid encoding leaves the valid encoding of a shorter prefix. Each prefix thus
has exactly one last token: the token that ends there and is compatible with the last token of the preceding
prefix. Two tokens are compatible if encoding their concatenation yields the same two tokens.
"""

from collections.abc import Iterable, Iterator, Sequence

from ticketmill.errors import Refused


class MergeTable:
    """A BPE vocabulary with token ids in merge-rank order: the alphabet first, then one token per merge.

    A token's spelling is a string with one character per alphabet symbol.
    """

    def __init__(self, alphabet: Sequence[str], merges: Iterable[tuple[str, str]]):
        self.spellings = list(alphabet)
        self._letters = len(alphabet)
        self._halves = [(token, token) for token in range(self._letters)]
        self._merged: dict[tuple[int, int], int] = {}
        token_ids = {symbol: token for token, symbol in enumerate(alphabet)}
        for left, right in merges:
            if (
                left not in token_ids
                or right not in token_ids
                or left + right in token_ids
            ):
                raise Refused(
                    "Every merge must make a new token out of two earlier ones."
                )
            self._halves.append((token_ids[left], token_ids[right]))
            token_ids[left + right] = self._merged[self._halves[-1]] = len(
                self.spellings
            )
            self.spellings.append(left + right)
        self._build_automaton(self._attainable_tokens())

    def encode_sorted(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the token ids of each word, reusing the results for a prefix shared with the previous word."""
        transitions = self._moves
        failure_links = self._fallbacks
        outputs = self._endings
        spellings = self.spellings
        pair_cache: dict[int, bool] = {}
        prev_word = ""
        states = [0]
        last_tokens = [-1]
        n_vocab = len(spellings)
        for word in words:
            end = min(len(word), len(prev_word))
            while not word.startswith(prev_word[:end]):
                end = end * 7 // 8
            del states[end + 1 :], last_tokens[end + 1 :]
            prev_word, state = word, states[end]

            for symbol in word[end:]:
                next_states = transitions[symbol]
                while state not in next_states:
                    state = failure_links[state]
                state = next_states[state]
                end += 1
                for token, length in outputs[state]:
                    if length == end:
                        break
                    left = last_tokens[end - length]
                    if (
                        is_compatible := pair_cache.get(left * n_vocab + token)
                    ) is None:
                        is_compatible = pair_cache[left * n_vocab + token] = (
                            self.compatible(left, token, n_vocab)
                        )
                    if is_compatible:
                        break
                states.append(state)
                last_tokens.append(token)

            tokens = []
            while end:
                tokens.append(token := last_tokens[end])
                end -= len(spellings[token])
            yield tokens[::-1]

    def compatible(self, left: int, right: int, rank_limit: int) -> bool:
        """Return True if no merge with a token id below `rank_limit` would cross the boundary between two tokens.

        Undoes their merges in reverse rank order and looks up each pair that was adjacent at the boundary.
        """
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left < self._letters and right < self._letters:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                # When two occurrences of the same merge overlap, the left one takes precedence.
                rank_limit = right + 1
                right = self._halves[right][0]
        return False

    def _attainable_tokens(self) -> list[int]:
        """Return the tokens that encode to themselves. No other token can appear in an encoding."""
        reachable = [True] * self._letters
        for token, (left, right) in enumerate(
            self._halves[self._letters :], self._letters
        ):
            reachable.append(
                reachable[left]
                and reachable[right]
                and self.compatible(left, right, token)
            )
        return [token for token, is_reachable in enumerate(reachable) if is_reachable]

    def _build_automaton(self, tokens: list[int]) -> None:
        """Build an Aho-Corasick automaton whose state is the longest input suffix that is a prefix of some token.

        For each state, `_endings` lists all tokens that are suffixes of the input, with their lengths, longest first.
        """
        token_ids = {self.spellings[token]: token for token in tokens}
        prefixes = {
            spelling[:end]
            for spelling in token_ids
            for end in range(1, len(spelling) + 1)
        }
        self._moves: dict[str, dict[int, int]] = {
            symbol: {} for symbol in self.spellings[: self._letters]
        }
        self._fallbacks = [0]
        self._endings: list[tuple[tuple[int, int], ...]] = [()]
        states = {"": 0}
        for prefix in sorted(prefixes, key=len):
            failure_link = next(
                states[prefix[skip:]]
                for skip in range(1, len(prefix) + 1)
                if prefix[skip:] in states
            )
            exact_match = (
                ((token_ids[prefix], len(prefix)),) if prefix in token_ids else ()
            )
            states[prefix] = self._moves[prefix[-1]][states[prefix[:-1]]] = len(states)
            self._fallbacks.append(failure_link)
            self._endings.append(exact_match + self._endings[failure_link])
