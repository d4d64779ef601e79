"""A small default lexicon for Russian and English reviews, used when no word lists are supplied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.sizing import create_local_df
from shelflens.sources import schemas

# Regular inflection suffixes, keyed by the lemma's suffix. Keywords are written as stem|suffix.
_INFLECTION_SUFFIXES = {
    "": "а у ом е ы ов ами ах",
    "а": "ы и е у ой ами ах",
    "о": "а у ом е",
    "ь": "и ью",
    "ый": "ая ое ые ого ому ым ом ой ую ых ыми о",
    "ий": "ая ое ие ого ому им ом ой ую их ими о",
    "ой": "ая ое ие ые ого ому ую их ых о",
    "ть": "л ла ло ли",
    "ться": "лся лась лось лись",
    "-": "s ed ly",
}

# Maps each aspect to its display name, keywords and key phrases. Keywords are terms a buyer would use on a
# return form, with one line each for Russian nouns, adjectives and verbs, followed by English keywords.
_ASPECTS = {
    "defect": (
        "Defects",
        """брак| неисправност|ь поломк|а трещин|а вмятин|а протечк|а
        неисправн|ый надорванн|ый гнут|ый ржав|ый
        заклини|ть перегоре|ть отвали|ться
        faulty broken crack|- leak|-""",
        ("не включается", "вышел из строя", "stopped working"),
    ),
    "size": (
        "Size and fit",
        """размер| обхват| диаметр| посадк|а ростовк|а
        тесноват|ый коротковат|ый мешковат|ый громоздк|ий
        натира|ть сполза|ть
        size baggy tight|-""",
        ("размерная сетка", "не налезает", "too small", "too big"),
    ),
    "delivery": (
        "Delivery",
        """доставк|а курьер| посылк|а постамат| отправк|а пересорт|
        вскрыт|ый недоставленн|ый
        опозда|ть затеря|ться недоложи|ть
        delivery courier parcel|-""",
        ("пункт выдачи", "перенесли дату", "arrived late"),
    ),
    "quality": (
        "Quality",
        """качеств|о пошив| сборк|а фурнитур|а отделк|а
        халтурн|ый недолговечн|ый шершав|ый
        полиня|ть истрепа|ться растяну|ться
        quality flimsy shoddy""",
        ("торчат нитки", "на один раз", "poorly made"),
    ),
    "price": (
        "Price",
        """цен|а ценник| наценк|а скидк|а
        накладн|ый невыгодн|ый дороговат|ый
        подорожа|ть подешеве|ть
        price overpriced expensive""",
        ("таких денег", "деньги на ветер", "waste of money"),
    ),
}

# Stop words: general function words, plus review terms that carry no topic information.
_FUNCTION_WORDS = "а без бы был была было в вот для до же за и из или к как на но о он она от по при с так то у что это"
_ENGLISH_FUNCTION_WORDS = "and but for has not the this was with"
_REVIEW_STOP_WORDS = "вообще заказ очень покупка просто товар"


def build_default_lexicon(spark: SparkSession) -> DataFrame:
    general_stop_words = f"{_FUNCTION_WORDS} {_ENGLISH_FUNCTION_WORDS}".split()
    rows = [("general", "stop", word) for word in general_stop_words]
    rows += [
        ("topics", "stop", word)
        for word in general_stop_words + _REVIEW_STOP_WORDS.split()
    ]
    for aspect, (title, keywords, phrases) in _ASPECTS.items():
        rows += [
            (aspect, "title", title),
            *[(aspect, "phrase", phrase) for phrase in phrases],
        ]
        rows += [(aspect, "word", _inflect(keyword)[0]) for keyword in keywords.split()]
    return create_local_df(spark, rows, schemas.TABLES["lexicon"])


def build_default_lemmas(spark: SparkSession) -> DataFrame:
    """Build a word-to-lemma table from the regular inflections of the default keywords."""
    inflections = [
        _inflect(keyword)
        for _, keywords, _ in _ASPECTS.values()
        for keyword in keywords.split()
    ]
    return create_local_df(
        spark,
        {form: forms[0] for forms in inflections for form in forms}.items(),
        schemas.TABLES["lemmas"],
    )


def _inflect(keyword: str) -> list[str]:
    """Return a keyword's lemma followed by its inflected forms."""
    stem, separator, lemma_suffix = keyword.partition("|")
    return (
        [
            stem + suffix
            for suffix in (
                lemma_suffix.strip("-"),
                *_INFLECTION_SUFFIXES[lemma_suffix].split(),
            )
        ]
        if separator
        else [stem]
    )
