"""Round-trip test for the zone lookup CSV parser, using randomly generated lines."""

import random

from meterhouse.operators.zones import parse_lookup_lines
from meterhouse.sources.datasets import create_local_df
from tests.support import rows


def test_csv_fields_round_trip(spark):
    rng, lines, expected = random.Random(11), [], []
    for location_id in range(3000):
        random_values = (
            "".join(rng.choices('ab", \\é#', k=rng.randrange(5))) for _ in range(5)
        )
        fields = [str(location_id), *random_values][: rng.choice([2, 3, 4, 4, 4, 5])]
        encoded_fields = [
            (
                '"' + field.replace('"', '""') + '"'
                if '"' in field or "," in field or rng.random() < 0.5
                else field
            )
            for field in fields
        ]
        if encoded_fields[-1].startswith('"') and rng.random() < 0.3:
            encoded_fields[-1] = encoded_fields[-1][:-1]
        lines.append((",".join(encoded_fields),))
        accepted = (location_id, fields[1] or None, None)
        rejected = (None, None, "field_count")
        expected.append(lines[-1] + (accepted if len(fields) == 4 else rejected))

    assert (
        rows(parse_lookup_lines(create_local_df(spark, lines, "line_text string")))
        == expected
    )
