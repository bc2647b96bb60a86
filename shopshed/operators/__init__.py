"""DataFrame-to-DataFrame transformations.

Operators expect invalid numeric values to be null already (see ``sources.inputs.nullify_invalid_values``). Unless
documented otherwise, ``stores`` and ``sites`` are the accepted rows, unique by store name and scenario respectively.
"""
