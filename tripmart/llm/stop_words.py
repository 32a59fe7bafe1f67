"""Lowercase stop words for English, German, French and Spanish."""

STOP_WORDS_BY_LANGUAGE = {
    "en": "a an and are as at be but by for from had has have he i in is it not of on or she that"
    " the they this to was we were which will with you",
    "de": "als an auch auf das dem den der des die ein eine er es für im in ist mit nicht sich sie"
    " und von zu",
    "fr": "à au avec ce dans de des du elle en est et il la le les ne par pas pour que qui se sur"
    " un une",
    "es": "a al como con de del el en es la las lo los no para por que se su un una y",
}

STOP_WORDS = tuple(sorted(set(" ".join(STOP_WORDS_BY_LANGUAGE.values()).split())))
