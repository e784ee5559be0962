"""Word lists for classifying tokens. All entries are lowercase."""

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = frozenset("""
    adam alejandro alice amanda ana andrea andrew anna antonio barbara ben bob brian camille carlos
    carmen carol charles chloé claire daniel david diego elena elizabeth emily emma eric eve felix
    françois george grace hannah hans helen henry isabel jack james jane javier jean jennifer
    jessica john jorge josé joseph juan julia jürgen karen kevin klaus laura linda lisa louis lucas
    lucía luis lukas manuel maria maría marie mark mary matthew michael miguel monika nicolas
    olivia pablo patricia paul pedro peter pierre richard robert sabine sarah sofia sophie stefan
    steven susan thomas tom ursula william wolfgang
    """.split())

# Honorifics that precede a name.
TITLES = frozenset(
    "dr frau herr madame miss mme monsieur mr mrs ms prof señor señora sr sra".split()
)

# Street name prefixes and suffixes.
STREET_WORDS = frozenset(
    "allee ave avenida avenue blvd boulevard calle court drive lane place platz rd road rue "
    "straße street way weg".split()
)

MONTHS = frozenset(
    "january february march april may june july august september october november december".split()
)

NUMBER_WORDS = frozenset("""
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
    """.split())

# Units grouped by dimension. Slashes separate aliases of a unit; plurals ending in -s are implied.
UNITS = {
    "length": "mm/millimeter/millimetre cm/centimeter/centimetre m/meter/metre "
    "km/kilometer/kilometre inch/inches ft/foot/feet yd/yard mile",
    "mass": "mg/milligram g/gram kg/kilogram/kilo ton/tonne oz/ounce lb/pound",
    "volume": "ml/milliliter/millilitre l/liter/litre cup pint quart gal/gallon",
    "time": "sec/second min/minute h/hr/hour day week month yr/year",
    "speed": "mph kph/kmh knot",
    "temperature": "°/degree celsius fahrenheit kelvin",
    "energy": "joule calorie kwh mwh",
    "money": "$/dollar/usd €/euro/eur £/gbp ¥/yen cent peso rupee",
    "share": "%/percent",
}

# English words that are capitalised at the start of a sentence but are never treated as names.
SENTENCE_OPENERS = frozenset("""
    a after all an and are as assume at because before both but by calculate can compute consider
    determine did do does during each every find for from given he her his how i if in is it its
    let my now of on our she since so solve some suppose that the their then there these they this
    those to was we were what when where which while who why will with you your
    """.split())
