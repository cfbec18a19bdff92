"""Fixed word lists and lookup tables that decide results.

These values define the published behaviour of the analysis and must stay as they
are; each list is kept in its natural order with a note on what it holds.
"""

# Entity types left out of the report (numbers, dates and works are not topics).
SKIPPED_ENTITY_TYPES = ["CARDINAL", "ORDINAL", "PERCENT", "WORK_OF_ART", "DATE"]

# Lower-cased entity names that are never reported: day words, publishers and bylines.
STOPLISTED_NAMES = [
    "tyler durden",
    "today",
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
    "today's",
    "toto",
    "week's",
    "hollywood in toto",
    "jason moser",
    "ron gross",
    "andy cross",
    "emily flippen",
    "matt argersinger",
    "jim mueller",
    "tom gardner",
    "benzinga",
    "axios",
    "mto news",
    "yahoo entertainment",
    "google news",
    "cnbc",
    "cnn",
    "fox news",
    "yahoo finance",
    "usa today",
    "the wall street journal",
    "rt.com",
]

# Title-cased spellings mapped to one canonical entity name.
ENTITY_ALIASES = {
    "Us": "United States",
    "U.s": "United States",
    "U.s.a": "United States",
    "Usa": "United States",
    "United States Of America": "United States",
    "Uk": "United Kingdom",
    "U.k": "United Kingdom",
    "Eu": "European Union",
    "E.u": "European Union",
    "Covid-19": "COVID",
    "Covid": "COVID",
    "Un": "United Nations",
    "U.n": "United Nations",
    "Nato": "North Atlantic Treaty Organization",
    "Biden": "Joe Biden",
    "Tesla": "Tesla Inc",
    "TSLA": "Tesla Inc",
    "Russian": "Russia",
    "Russians": "Russia",
    "Chinese": "China",
    "Ukrainian": "Ukraine",
}

# Lower-cased title substrings that force an article's sentiment to negative.
NEGATIVE_PHRASES = [
    "preyed",
    "dies",
    "dead",
    "died",
    "death",
    "assault",
    "kills",
    "killed",
    "cases rise",
    "cases surge",
    "spreads rapidly",
    "equities plunge",
    "stocks plunge",
    "equities nosedive",
    "hospitalizations rise",
    "rape",
    "accuse",
]

# Readable descriptions of the 18 OntoNotes entity types.
ENTITY_TYPE_DESCRIPTIONS = {
    "PERSON": "People, including fictional.",
    "NORP": "Nationalities or religious or political groups.",
    "FAC": "Buildings, airports, highways, bridges, etc.",
    "ORG": "Companies, agencies, institutions, etc.",
    "GPE": "Countries, cities, states.",
    "LOC": "Non-GPE locations, mountain ranges, bodies of water.",
    "PRODUCT": "Objects, vehicles, foods, etc. (Not services.)",
    "EVENT": "Named hurricanes, battles, wars, sports events, etc.",
    "WORK_OF_ART": "Titles of books, songs, etc.",
    "LAW": "Named documents made into laws.",
    "LANGUAGE": "Any named language.",
    "DATE": "Absolute or relative dates or periods.",
    "TIME": "Times smaller than a day.",
    "PERCENT": "Percentage, including %",
    "MONEY": "Monetary values, including unit.",
    "QUANTITY": "Measurements, as of weight or distance.",
    "ORDINAL": "first, second, etc.",
    "CARDINAL": "Numerals that do not fall under another type.",
}

# Mood shown for a positivity score: (lowest score of the band, mood character),
# from the happiest band down; a score below every bound gets the last mood.
MOOD_BANDS = [
    (66, "\U0001F604"),
    (51, "\U0001F642"),
    (40, "\U0001F610"),
    (31, "\U0001F620"),
]
LOWEST_MOOD = "\U0001F621"

# Abbreviations whose final dot does not end a sentence.
SENTENCE_ABBREVIATIONS = ["Mr", "Mrs", "Ms", "Dr", "St", "Jr", "Sr"]

# Newsletter digest frequencies accepted from the signup form (case-exact).
FREQUENCIES = ["Weekly", "Monthly", "Never"]

# Feed MIME types announced by <link rel="alternate"> tags.
FEED_LINK_TYPES = [
    "application/rss+xml",
    "text/xml",
    "application/atom+xml",
    "application/x.atom+xml",
    "application/x-atom+xml",
]

# File names guessed next to a site's URL when its page names no feed.
GUESSED_FEED_FILES = ["atom.xml", "index.atom", "index.rdf", "rss.xml", "index.xml", "index.rss"]

# Content categories analysed independently.
CATEGORIES = ["world", "markets", "politics", "entertainment"]
