"""Domain constants: record schema, classes, model architectures and client assignments."""

FEATURES = tuple(f"f{position}" for position in range(41))
TEXT_FEATURES = ("f1", "f2", "f3")
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in TEXT_FEATURES)

# Each raw input line contains the features, the attack name and a difficulty score.
RECORD_WIDTH = len(FEATURES) + 2

# Attack categories. A category's class code is its index in this alphabetical list.
CLASSES = ("dos", "normal", "probe", "r2l", "u2r")
NORMAL_CLASS = CLASSES.index("normal")
RARE_CLASSES = (CLASSES.index("r2l"), CLASSES.index("u2r"))

# Default attack names by category, used when a job has no taxonomy table.
ATTACKS_BY_CLASS = {
    "dos": (
        "apache2",
        "back",
        "land",
        "mailbomb",
        "neptune",
        "pod",
        "processtable",
        "smurf",
        "teardrop",
        "udpstorm",
    ),
    "normal": ("normal",),
    "probe": ("ipsweep", "mscan", "nmap", "portsweep", "saint", "satan"),
    "r2l": (
        "ftp_write",
        "guess_passwd",
        "httptunnel",
        "imap",
        "multihop",
        "named",
        "phf",
        "sendmail",
        "snmpgetattack",
        "snmpguess",
        "spy",
        "warezclient",
        "warezmaster",
        "worm",
        "xlock",
        "xsnoop",
    ),
    "u2r": (
        "buffer_overflow",
        "loadmodule",
        "perl",
        "ps",
        "rootkit",
        "sqlattack",
        "xterm",
    ),
}

DETECTOR_LAYERS = (len(FEATURES), 64, 32, len(CLASSES))
LINEAR_LAYERS = (len(FEATURES), len(CLASSES))
ARCHITECTURES = {"mlp": DETECTOR_LAYERS, "linear": LINEAR_LAYERS}

# Label-skew partitioning: each client gets all records of three consecutive class codes.
CLIENT_CLASSES = {client: (client, client + 1, client + 2) for client in range(3)}

# Loss weights by class code for evaluation reports. They are hard-coded rather than computed
# from the data so that losses are comparable across runs.
EVALUATION_WEIGHTS = (1 / 67343, 1 / 45927, 1 / 11656, 1 / 995, 1 / 52)

BATCH_SIZE = 32
FINAL_ROUND = 3
DEFAULT_SEED = 42
