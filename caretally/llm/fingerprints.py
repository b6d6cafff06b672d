"""Order MinHash fingerprints (Marçais and others, 2019), with built-in functions only.

A text is a sequence of k-mers of words. Each k-mer is numbered by how often it came before, so that
repeats are different elements. Every slot of the fingerprint has its own random order of them. It
takes the few that come first, puts them back in the order of the text, and hashes that tuple.
Unlike plain MinHash, a slot therefore changes when passages are moved or repeated.

The orders are drawn as in SuperMinHash (Ertl, 2017). Each element tours all slots along a route
that its hash decides, and a slot ranks the elements by when they arrive. Only the first few
matter, so the more elements a text has, the sooner their tours can end. One sort serves all slots.
"""

from dataclasses import dataclass
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.llm.expressions import bind, select_corpus, count_below

# A word of up to 24 characters, or one character of the East Asian scripts that use no spaces.
_WORD = r"[^\s⺀-鿿]{1,24}|\S"
_SLOT_DIGITS = 4
# An element is one long: a 32-bit hash above a position, so that sorting orders by both.
_POSITION_BITS = 31
_NO_POSITION = (1 << _POSITION_BITS) - 1
# Tours go on until the average slot has had this many times the visitors that it needs.
_OVERSAMPLING_FACTOR = 3


@dataclass(frozen=True)
class OrderMinHash:
    """Fingerprints of ``slots`` tuples, each of ``tuple_size`` k-mers of ``k`` words."""

    k: int = 2
    tuple_size: int = 2
    slots: int = 128

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size) < 1 or not 2 <= self.slots <= 1024:
            raise ValueError(
                "k and tuple_size must be positive, and slots from 2 to 1024"
            )

    def fingerprint(self, text: Column) -> Column:
        """A whole text's fingerprint as hexadecimal digits.

        White space only separates words, so null, empty and blank texts share one fingerprint.
        K-mers reach beyond both ends of the text, which gives even the shortest text some.
        """
        words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD), 0)

        def signature(kmers: Column) -> Column:
            visits = bind(
                bind(F.sort_array(kmers), _hash_kmer_occurrences), self._visits
            )
            return bind(visits, lambda in_order: self._signature(kmers, in_order))

        return bind(bind(words, self._kmers), signature)

    def fingerprints(self, docs: DataFrame) -> DataFrame:
        """Per row ``doc_id`` and ``fingerprint``. Repeated rows and null ids pass through."""
        return select_corpus(docs).select(
            "doc_id", self.fingerprint(F.col("text")).alias("fingerprint")
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """From 0 to 1, how alike the texts of two fingerprints are; null if either is null.

        A slot agrees only if all k-mers of its tuple do, so the share of agreeing slots is taken
        to the root of the tuple size. For texts in the same order that estimates their Jaccard
        similarity, repeats counted.
        """

        def agreeing(both: Column) -> Column:
            starts = F.sequence(
                F.lit(1), F.lit(self.slots * _SLOT_DIGITS), F.lit(_SLOT_DIGITS)
            )
            width = F.lit(_SLOT_DIGITS)
            is_equal = F.transform(
                starts,
                lambda at: both[0].substr(at, width) == both[1].substr(at, width),
            )
            return F.aggregate(
                is_equal, F.lit(0), lambda total, one: total + one.cast("int")
            )

        matches = bind(F.array(left.cast("binary"), right.cast("binary")), agreeing)
        return F.pow(matches / self.slots, 1 / self.tuple_size)

    def _kmers(self, words: Column) -> Column:
        def element(at: Column) -> Column:
            parts = (
                F.coalesce(F.get(words, at - back), F.lit(" "))
                for back in range(self.k)
            )
            return _pack_element(F.xxhash64(*parts), at)

        last = F.greatest(F.size(words) + self.k - 2, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), element)

    @property
    def _cell_shift(self) -> int:
        """A visit is an element whose bits from this one up say which slot it is in, and when."""
        return 63 - (self.slots**2 - 1).bit_length()

    def _visits(self, elements: Column) -> Column:
        """The first steps of all tours, sorted by slot, then step, then the element's hash.

        Before each slot's visits stands a divider, which has no position.
        """
        slots, shift = self.slots, self._cell_shift
        # A stride that shares no factor with the number of slots leads to each of them once.
        strides = [
            stride * slots + 1 for stride in range(slots) if gcd(stride, slots) == 1
        ]

        def tour(element: Column, last_step: Column) -> Column:
            route = F.shiftright(element, shift)
            start = route - route % slots
            stride = F.lit(strides)[route % slots % len(strides)]
            return F.transform(
                F.sequence(start, start + last_step * stride, stride),
                lambda cell: F.shiftleft(cell % slots**2, shift)
                + element % (1 << shift),
            )

        steps = F.ceil(
            _OVERSAMPLING_FACTOR * self.tuple_size * slots / F.size(elements)
        )
        last_step = F.least(steps, F.lit(slots)) - 1
        tours = bind(
            last_step, lambda last: F.transform(elements, lambda one: tour(one, last))
        )
        dividers = ", ".join(f"{(slot * slots << shift) - 1}L" for slot in range(slots))
        return F.sort_array(F.concat(F.flatten(tours), F.expr(f"array({dividers})")))

    def _signature(self, kmers: Column, visits: Column) -> Column:
        """Hash what follows each divider. In the rare slot with too few visitors, that is fewer."""

        def tuple_hash(divider: Column) -> Column:
            places = (
                (divider + step + 1) % F.size(visits) for step in range(self.tuple_size)
            )
            in_text_order = F.sort_array(
                F.array(*(_unpack_position(visits[at]) for at in places))
            )
            hashed = F.xxhash64(
                F.transform(in_text_order, lambda at: _unpack_hash(F.get(kmers, at)))
            )
            digits = F.hex(F.shiftrightunsigned(hashed, 64 - 4 * _SLOT_DIGITS))
            return F.lpad(digits, _SLOT_DIGITS, "0")

        places = F.sequence(F.lit(0), F.size(visits) - 1)
        dividers = F.filter(
            places, lambda at: _unpack_position(visits[at]) == _NO_POSITION
        )
        return F.lower(F.array_join(F.transform(dividers, tuple_hash), ""))


def _hash_kmer_occurrences(by_kmer: Column) -> Column:
    """Number the repeats among k-mers sorted by hash and position, and hash k-mer and number."""

    def numbered(element: Column, at: Column) -> Column:
        kmer = _unpack_hash(element)
        first_alike = count_below(by_kmer, F.shiftleft(kmer, _POSITION_BITS))
        earlier = F.when(
            _unpack_hash(F.get(by_kmer, at - 1)) == kmer, at - first_alike
        ).otherwise(0)
        return _pack_element(F.xxhash64(kmer, earlier), _unpack_position(element))

    return F.transform(by_kmer, numbered)


def _pack_element(hashed: Column, position: Column) -> Column:
    return F.shiftleft(F.shiftrightunsigned(hashed, 32), _POSITION_BITS).bitwiseOR(
        position
    )


def _unpack_hash(element: Column) -> Column:
    return F.shiftright(element, _POSITION_BITS)


def _unpack_position(element: Column) -> Column:
    return element.bitwiseAND(_NO_POSITION)
