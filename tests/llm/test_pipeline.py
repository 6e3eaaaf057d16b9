"""All stages of the corpus pipeline in a row, on documents with odd rows and clashing columns.

The texts are made up for the test.
"""

import random
from tabloom.llm import language_id

VOCABULARY = {"aa": "ba ne ti so lu".split(), "bb": "xor gim wek pud zyf".split()}


def test_number_signs_are_no_letters():
    assert not language_id.has_letter("½ ² ① 12 _".encode())
    assert language_id.has_letter("12 é".encode()) and language_id.has_letter("漢".encode())
