"""Fixed-width record layouts of the mainframe files."""

from greenbar.functions.layout import Field, Layout
from greenbar.sources.tables import N_SLOTS

# A party record has a 621-byte section per customer slot and ends with the five address references.
_SLOT_BYTES = 621
PARTY_RECORD = Layout(
    *(
        field
        for slot_index in range(N_SLOTS)
        for field in (
            Field(f"custno{slot_index + 1}", 1 + slot_index * _SLOT_BYTES, 11),
            Field(f"town{slot_index + 1}", 407 + slot_index * _SLOT_BYTES, 30),
            Field(f"postcode{slot_index + 1}", 457 + slot_index * _SLOT_BYTES, 5),
            Field(f"state_id{slot_index + 1}", 467 + slot_index * _SLOT_BYTES, 2),
            Field(f"addref{slot_index + 1}", 8225 + slot_index * 6, 6, "packed"),
        )
    ),
    length=8254,
)

# The address master fields of an address line.
ADDRESS_LINE = Layout(
    Field("custno", 1, 11),
    Field("addref", 13, 11),
    Field("city", 244, 25),
    Field("statex", 269, 3),
    Field("stateid", 272, 2),
    Field("zip", 274, 5),
    Field("zip2", 279, 4),
    Field("country", 283, 10),
)

# ADDRESS_LINE extended with the customer's name and street address.
CUSTOMER_LINE = Layout(
    *ADDRESS_LINE.fields,
    Field("name", 25, 40),
    Field("house", 65, 164),
    Field("street", 229, 15),
)
