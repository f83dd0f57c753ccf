"""Groups of languages that are easily mistaken for each other."""

import numpy as np

# ISO 639-1 codes by family or branch.
_LANGUAGES_BY_FAMILY = {
    "baltic": "lt lv",
    "bantu": "rw sn sw xh zu",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "indo-aryan": "as bn gu hi mr ne or pa sd si ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv mg mi ms su tl",
    "romance": "ca es fr gl it la oc pt ro",
    "semitic": "am ar he mt ti",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt ug uz",
    "uralic": "et fi hu",
}

FAMILY_BY_LANGUAGE = {
    language: family
    for family, members in _LANGUAGES_BY_FAMILY.items()
    for language in members.split()
}


def cluster_languages(languages: list[str], centroids: np.ndarray) -> dict[str, str]:
    """Assign each language a family by size-capped agglomerative clustering on cosine similarity.

    With n languages in families of size s, there are about (n / s)^2 / 2 + n * s / 2 pairwise classifiers.
    The size cap s = (2 * n)^(1/3) minimizes that count.
    """
    max_family_size = round((2 * len(languages)) ** (1 / 3))
    unit_vectors = centroids / np.maximum(
        np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9
    )
    left_indices, right_indices = np.triu_indices(len(languages), 1)
    order = np.argsort(
        -(unit_vectors @ unit_vectors.T)[left_indices, right_indices], kind="stable"
    )
    families = [[index] for index in range(len(languages))]
    for left, right in zip(left_indices[order].tolist(), right_indices[order].tolist()):
        if (
            families[left] is not families[right]
            and len(merged := families[left] + families[right]) <= max_family_size
        ):
            for member in merged:
                families[member] = merged
    return {
        language: (
            f"{languages[min(family)]} and kin"
            if len(family) > 1
            else f"{language} alone"
        )
        for language, family in zip(languages, families)
    }
