SELECT * EXCLUDE (raw) FROM loaded_aeroplane_models
