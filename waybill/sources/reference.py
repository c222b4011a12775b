"""Reference data of the business that the raw tables do not carry."""

# Extra-charge types: id -> (charge level, canonical name).
CHARGE_TYPES = {
    50: ("DISPATCH", "Custom Quote"),
    51: ("DISPATCH", "Off Day Loading"),
    52: ("DISPATCH", "Fuel Surcharge"),
    53: ("DISPATCH", "Transfer/Dock Delay 30 Min"),
    54: ("DISPATCH", "Transfer/Dock Delay 1 Hour"),
    62: ("STOP", "Stair Carry"),
    63: ("STOP", "Stops Over $3000"),
}
