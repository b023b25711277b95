"""Word lists for detecting personal names and generating matching pseudonyms."""

# Common given names by script and gender. Names that are also everyday words are left out.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        Alice Amelia Anna Barbara Camille Carmen Catherine Claudia Elena Elizabeth Emily Emma
        Fatima Hannah Helga Isabel Jane Jennifer Jessica Julia Laura Linda Lucía Margaret Maria
        Marie Mary María Monika Nathalie Olivia Patricia Priya Sabine Sarah Sophie Susan Ursula
        """.split(),
    (
        "latin",
        "male",
    ): """
        Ahmed Alejandro Andreas Antonio Carlos Charles Daniel David François George Hans Henry
        Jacques James Javier John Joseph José Juan Jürgen Klaus Luis Manuel Matthew Michael Miguel
        Nicolas Paul Peter Philippe Pierre Rahul Richard Robert Stefan Thomas William Wolfgang
        """.split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία".split(),
    ("greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος".split(),
}

# English, German, French and Spanish honorifics that precede a surname.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra".split()

# Gendered surname suffixes, as (male, female) pairs.
SURNAME_ENDINGS = (
    ("ski", "ska"),
    ("ский", "ская"),
    ("ов", "ова"),
    ("ев", "ева"),
    ("ин", "ина"),
    ("ος", "ου"),
    ("άκης", "άκη"),
)

# Vowels and consonants of each script, used to sample replacement letters.
LETTER_CLASSES = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
)
