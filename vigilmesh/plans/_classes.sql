['dos', 'normal', 'probe', 'r2l', 'u2r']
