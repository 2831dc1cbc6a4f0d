SELECT le, le::DOUBLE AS bound
FROM unnest([
    '0.005', '0.01', '0.025', '0.05', '0.075', '0.1', '0.25', '0.5', '0.75', '1.0', '2.5', '5.0', '+Inf'
]) bounds(le)
