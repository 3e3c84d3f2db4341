"""Reports on the marts: strength, types, abilities and effort yields."""
