WITH batch AS {{extended_features}}
SELECT * FROM {{batch_dimensions}}
