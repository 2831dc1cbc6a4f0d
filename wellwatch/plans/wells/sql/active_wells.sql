-- uses: usable_wells
SELECT id_well, name FROM usable_wells WHERE DATE '2026-03-15' BETWEEN active_from AND active_until
