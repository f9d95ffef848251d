"""Column names of the observation model and the feature sets built on them."""

ROW_ID = "row_id"
LABEL = "label"
TARGET = "track_bed_target"
SPEED = "velocity_magnitude"
SPEED_SQUARED = "speed_squared"

# The seven surface measurements, in the order models and reports use them.
SURFACE = (
    "surf_x",
    "surf_y",
    "surf_vx",
    "surf_vy",
    "surf_elv",
    "surf_dhdt",
    "surf_SMB",
)

# Columns of a stored observation point besides the measurements.
FLIGHT = "flight"
MEASURED_AT = "measured_at"
OBSERVATION = (ROW_ID,) + SURFACE + (TARGET, FLIGHT, MEASURED_AT)

# Feature sets compared by the modelling jobs.
FEATURE_SETS = {
    "full": SURFACE + (SPEED,),
    "components": SURFACE,
    "speed": tuple(c for c in SURFACE if c not in ("surf_vx", "surf_vy")) + (SPEED,),
    "no_dhdt": tuple(c for c in SURFACE if c != "surf_dhdt") + (SPEED,),
}

# Names of the arrays in the slab table.
TRACK = "track_bed"
GRIDS = SURFACE
